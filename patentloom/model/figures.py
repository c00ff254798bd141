"""Summary statistics shared by all summary reports, computed by cleaning each input only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.functions.dates import is_report_year
from patentloom.model.base import PatentModel
from patentloom.operators.ranking import COUNT, top_n_per_group
from patentloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)


@dataclass(frozen=True)
class Figures:
    """Entity totals, yearly patent counts and top-ranked entities of a model.

    Attributes:
        totals: Counts of patents, inventors and companies, including unlinked ones.
        years: (year, patent_count) for the report years.
        leaders: (entity, label, patent_count) for the top ten inventors, companies and countries.
    """

    totals: dict[str, int]
    years: DataFrame
    leaders: DataFrame

    @classmethod
    def of(cls, model: PatentModel) -> Figures:
        """Compute the statistics, counting cleaned rows while writing narrow scratch tables."""
        spark = model.patents.sparkSession

        def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
            return (df, df.count()) if model.is_stored else materialize_counted(df)

        def summarize_entities() -> tuple[DataFrame, list[int]]:
            actions = [
                partial(materialize_and_count, model.inventors),
                partial(materialize_and_count, model.companies),
            ]
            tables, totals = zip(*run_concurrently(spark, actions))
            return get_top_ten_per_entity(model.entity_counts(*tables)), totals

        yearly_counts = model.patents.groupBy("year").agg(F.count("*").alias(COUNT))
        actions = [
            partial(materialize_measured, yearly_counts, F.sum(COUNT)),
            summarize_entities,
        ]
        (years, patent_count), (top_entities, (inventor_count, company_count)) = (
            run_concurrently(spark, actions)
        )
        totals = {
            "patents": int(patent_count),
            "inventors": inventor_count,
            "companies": company_count,
        }
        return cls(totals, years.where(is_report_year()), top_entities)


def get_top_ten_per_entity(entity_counts: DataFrame) -> DataFrame:
    """Materialize and return the top ten labels for each entity type."""
    return materialize(top_n_per_group(entity_counts, "entity", "label"))
