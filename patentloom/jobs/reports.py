"""Build and publish the standard reports: sorted CSV files and one JSON document."""

import logging
from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.jobs.outputs import CSV_SCHEMAS, REPORT_FILES, Outputs
from patentloom.model.base import PatentModel
from patentloom.model.corpus import Corpus
from patentloom.model.figures import Figures, get_top_ten_per_entity
from patentloom.operators.frames import collect_as_records, union_with_label
from patentloom.operators.ranking import COUNT, leaders
from patentloom.plans.tables import get_first_details
from patentloom.plans.technology import leading_fields, section_counts
from patentloom.sources.published import read_csv_records, with_file_position

log = logging.getLogger(__name__)

# Report name -> (entity, label column). Despite its name, `country_trends` has no time dimension.
LEADERBOARDS = {
    "top_inventors": ("inventor", "name"),
    "top_companies": ("company", "name"),
    "country_trends": ("country", "country"),
}

# Report name -> (optional input table, required column, builder function).
TECHNOLOGY_REPORTS = {
    "cpc_analysis": ("raw_cpc", "cpc_section", section_counts),
    "wipo_analysis": ("raw_wipo", "wipo_field_title", leading_fields),
}


def build_leaderboard_reports(top_entities: DataFrame) -> dict[str, DataFrame]:
    """Split the output of `get_top_ten_per_entity` into the three leaderboards, keyed by name."""

    def build_report(entity: str, label_col: str) -> DataFrame:
        entity_counts = top_entities.where(F.col("entity") == entity).select(
            "label", COUNT
        )
        return leaders(entity_counts.toDF(label_col, COUNT), label_col)

    return {
        name: build_report(entity, label_col)
        for name, (entity, label_col) in LEADERBOARDS.items()
    }


def technology_files(corpus: Corpus) -> dict[str, DataFrame]:
    """Return the technology reports by name, skipping any missing its input or grouping column."""
    reports = {}
    for name, (table, required_col, build_report) in TECHNOLOGY_REPORTS.items():
        df = corpus.optional(table)
        if df is None:
            log.warning("Skipping %s: there is no %s input.", name, table)
        elif required_col not in df.columns:
            log.warning("Skipping %s: %s has no column %s.", name, table, required_col)
        else:
            reports[name] = build_report(df)
    return reports


def build_report_document(stats: Figures) -> DataFrame:
    """Build the single-row `patent_report` with totals, leaderboards and yearly trends."""
    leaderboards = build_leaderboard_reports(stats.leaders)

    def collect_leaderboard(name: str) -> Column:
        _, label_col = LEADERBOARDS[name]
        return collect_as_records(
            leaderboards[name], [COUNT, label_col], ascending=False
        )

    return stats.years.sparkSession.range(1, numPartitions=1).select(
        *[
            F.lit(n).cast("bigint").alias(f"total_{name}")
            for name, n in stats.totals.items()
        ],
        collect_leaderboard("top_inventors").alias("top_inventors"),
        collect_leaderboard("top_companies").alias("top_companies"),
        collect_leaderboard("country_trends").alias("top_countries"),
        collect_as_records(stats.years, "year").alias("yearly_trends"),
    )


def read_rankings(outputs: Outputs, report_names: list[str]) -> DataFrame:
    """Read two-column report files as (report, position, label, patent_count), in file order."""
    reports = {
        name: with_file_position(outputs.read(name)).toDF("position", "label", COUNT)
        for name in report_names
    }
    return union_with_label("report", reports)


def publish_reports(model: PatentModel, corpus: Corpus, outputs: Outputs) -> list[str]:
    """Overwrite all summary reports and return their names. Classifications come from `corpus`.

    A technology report whose input is missing is skipped, and its previous output is cleared.
    """

    def build_ranking_reports() -> dict[str, DataFrame]:
        stats = Figures.of(model)
        return build_leaderboard_reports(stats.leaders) | {
            "patent_report": build_report_document(stats)
        }

    def publish(builder: Callable[[], dict[str, DataFrame]]) -> list[str]:
        outputs.publish(reports := builder())
        return list(reports)

    builders = [
        build_ranking_reports,
        lambda: {"join_results": get_first_details(model)},
        partial(technology_files, corpus),
    ]
    published = list(
        chain(
            *run_concurrently(
                outputs.spark, [partial(publish, builder) for builder in builders]
            )
        )
    )
    for skipped in TECHNOLOGY_REPORTS.keys() - published:
        outputs.blank(skipped)
    return published


def publish_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each of the seven summary reports as a single file, and read back their records.

    Returns (file_name, position, fields), with CSV headers at position 0. For the JSON report,
    `fields` holds the top-level keys.
    """
    corpus = Corpus.open(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)

    def read_records(name: str) -> DataFrame:
        if name in CSV_SCHEMAS:
            return read_csv_records(
                spark, outputs.path(name), len(outputs.read(name).columns)
            )
        document = spark.read.text(outputs.path(name), wholetext=True)
        return document.select(F.lit(0), F.json_object_keys("value")).toDF(
            "position", "fields"
        )

    published = publish_reports(corpus, corpus, outputs)
    return union_with_label(
        "file_name", {REPORT_FILES[name]: read_records(name) for name in published}
    )


def publish_leaderboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the inventor, company and country leaderboards, and read them back."""
    reports = build_leaderboard_reports(
        get_top_ten_per_entity(Corpus.open(spark, data_dir).entity_counts())
    )
    return read_rankings(Outputs.at(spark, output_dir).publish(reports), list(reports))


def publish_json_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the JSON report of totals, leaderboards and yearly trends, and read it back."""
    document = build_report_document(Figures.of(Corpus.open(spark, data_dir)))
    return _publish_report(document, "patent_report", output_dir)


def patent_details_first_ten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first ten rows of the four-table join as `join_results`, and return them."""
    return _publish_report(
        get_first_details(Corpus.open(spark, data_dir)), "join_results", output_dir
    )


def cpc_section_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the row counts per CPC section as `cpc_analysis`, and return them."""
    counts = section_counts(Corpus.open(spark, data_dir).raw("raw_cpc"))
    return _publish_report(counts, "cpc_analysis", output_dir)


def top_wipo_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten technology fields by row count as `wipo_analysis`, and return them."""
    top_fields = leading_fields(Corpus.open(spark, data_dir).raw("raw_wipo"))
    return _publish_report(top_fields, "wipo_analysis", output_dir)


def _publish_report(report: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return (
        Outputs.at(report.sparkSession, output_dir).publish({name: report}).read(name)
    )
