"""Fast estimates from mergeable sketches, which shuffle fixed-size summaries instead of IDs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import is_report_year
from patentloom.model.base import count_patents
from patentloom.model.cleaning import INVALID_DATE_YEAR, with_location
from patentloom.model.corpus import Corpus
from patentloom.operators.frames import select_non_null, union_with_label
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import COUNT
from patentloom.sources.published import write_parquet
from patentloom.sources.scratch import new_scratch_path

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a non-null column.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(column), HLL_REGISTER_BITS)


def approx_country_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patents and inventors per country of residence and year.

    `row_count` is the exact number of inventor records.
    """
    corpus = Corpus.open(spark, data_dir)
    records = corpus.inventor_records.where(F.col("inventor_id").isNotNull())
    years = corpus.patent_years.where(is_report_year())
    return (
        skew_join(with_location(records, corpus.places), years, "patent_id")
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(build_hll_sketch("patent_id")).alias("patents"),
            F.hll_sketch_estimate(build_hll_sketch("inventor_id")).alias("inventors"),
        )
    )


def field_year_sketches(corpus: Corpus) -> DataFrame:
    """Return (wipo_field_title, year, sketch) for the inventors active in each field and year."""
    years = corpus.patent_years.where(F.col("year") != INVALID_DATE_YEAR)
    fields = skew_join(corpus.wipo_fields, years, "patent_id")
    return (
        skew_join(corpus.inventor_links, fields, "patent_id")
        .groupBy("wipo_field_title", "year")
        .agg(build_hll_sketch("inventor_id").alias("sketch"))
    )


def estimate_rolling_inventors(sketches: DataFrame, window_years: int = 5) -> DataFrame:
    """Estimate distinct inventors per field over a rolling window ending in each report year."""
    end_years = F.sequence("year", F.col("year") + window_years - 1)
    return (
        sketches.withColumn("end_year", F.explode(end_years))
        .where(is_report_year("end_year"))
        .groupBy("wipo_field_title", "end_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("inventors"))
    )


def approx_rolling_inventors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active inventors per field over rolling five-year windows from yearly sketches.

    The sketches are written to `field_year_sketches` under `output_dir`, so
    `estimate_rolling_inventors` can compute other window sizes without rereading the records.
    """
    path = f"{output_dir or new_scratch_path(spark, 'sketches')}/field_year_sketches"
    sketches = field_year_sketches(Corpus.open(spark, data_dir))
    return estimate_rolling_inventors(write_parquet(sketches, path))


def approx_count_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of patents per inventor ID and per company ID."""
    corpus = Corpus.open(spark, data_dir)
    counts = {
        "inventor": count_patents(corpus.inventor_links, "inventor_id").select(COUNT),
        "company": count_patents(corpus.company_links, "company_id").select(COUNT),
    }
    quantiles = F.percentile_approx(
        COUNT, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        union_with_label("entity", counts)
        .groupBy("entity")
        .agg(F.count("*").alias("n"), quantiles.alias(COUNT))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("entity", "n", F.inline(F.arrays_zip("percent", COUNT)))
        .select("entity", "percent", "n", COUNT)
    )


def approx_prolific_inventors(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.0002,
    merge_groups: int = 64,
) -> DataFrame:
    """Find inventors on more than `min_share` of all records, using a frequent-items sketch.

    There are no false negatives, no inventor below `min_share / 2` is returned, and the error is at
    most `min_share / 4` of all records. Per-task sketches are first merged into `merge_groups`
    groups, which caps the number of sketches the final task merges regardless of input size.
    """
    max_error = min_share / 4
    # The sketch's error is at most 3.5 / slots of all rows, and its load factor is 0.75.
    max_items_tracked = math.ceil(3.5 / max_error * 0.75)
    threshold = min_share - max_error
    inventors = select_non_null(
        Corpus.open(spark, data_dir).inventor_records, "inventor_id"
    )
    partial_sketches = (
        inventors.withColumn("merge_group", F.spark_partition_id() % merge_groups)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(inventor_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    )
    return (
        merged_sketch.select(F.inline(frequent_items), "total_rows")
        .where(F.col("count") >= threshold * F.col("total_rows"))
        .toDF("inventor_id", "estimated_rows", "total_rows")
    )
