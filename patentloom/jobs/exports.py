"""Export clean data for downstream tools as flat CSV files or one nested JSON record per patent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.jobs.outputs import Outputs
from patentloom.model.base import PatentModel
from patentloom.model.corpus import Corpus
from patentloom.operators.frames import union_with_label
from patentloom.operators.joins import skew_join


def build_clean_exports(model: PatentModel) -> dict[str, DataFrame]:
    """Return the DataFrames for the three clean CSV exports, keyed by output name."""
    return {
        "clean_patents": model.patents,
        "clean_inventors": model.inventors,
        "clean_companies": model.companies,
    }


def export_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export clean patents, inventors and companies as CSV, then read back and return all rows."""
    exports = build_clean_exports(Corpus.open(spark, data_dir))
    outputs = Outputs.at(spark, output_dir).publish(exports)
    output_dfs = {
        name: outputs.read(name).withColumnRenamed(df.columns[0], "id")
        for name, df in exports.items()
    }
    return union_with_label("file_name", output_dfs)


def build_nested_patents(corpus: Corpus) -> DataFrame:
    """Return each patent with sorted arrays of its inventors, companies and CPC sections.

    Each array is aggregated separately from deduplicated links, which avoids join fan-out and
    means no task holds more than the record it writes.
    """

    def collect_by_patent(df: DataFrame, element: Column, name: str) -> DataFrame:
        return df.groupBy("patent_id").agg(
            F.sort_array(F.collect_list(element)).alias(name)
        )

    inventors = skew_join(
        corpus.inventor_links.distinct(), corpus.inventor_names, "inventor_id"
    )
    companies = skew_join(
        corpus.company_links.distinct(), corpus.companies, "company_id"
    )
    arrays = {
        "inventors": (inventors, F.struct("inventor_id", "name")),
        "companies": (companies, F.struct("company_id", "name")),
        "cpc_sections": (corpus.cpc_codes("cpc_section"), F.col("cpc_section")),
    }
    records = corpus.patents
    for name, (df, element) in arrays.items():
        records = records.join(
            collect_by_patent(df, element, name), "patent_id", "left"
        )
    return records.select(
        "patent_id",
        "title",
        "year",
        *[F.coalesce(name, F.array()).alias(name) for name in arrays]
    )


def export_patent_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one nested JSON record per patent, then read back and return the records."""
    exports = {"patent_records": build_nested_patents(Corpus.open(spark, data_dir))}
    return Outputs.at(spark, output_dir).publish(exports).read("patent_records")
