"""Chart data for the distribution of patents across inventors, companies and countries.

The transformations accept any DataFrame with a `patent_count` column, from a top ten to all names.
Their windows run over the top N rows or the frequency table, never over the full set of names.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.ratios import percent, integer_divide
from patentloom.model.corpus import Corpus
from patentloom.operators.frames import union_by_name, union_with_label
from patentloom.operators.ordering import OrderedRows
from patentloom.operators.ranking import (
    COUNT,
    LEADERBOARD_ROWS,
    build_frequency_table,
    labels_in_top,
    leaders,
    top_n_with_position,
)

MIN_DENSITY = 1e-200


def sum_top_and_rest(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return one row with the sum of the `k` largest counts (`top`) and of all others (`rest`)."""
    frequencies = build_frequency_table(counts).withColumn("leading", labels_in_top(k))
    remaining_labels = F.col("labels") - F.col("leading")
    return frequencies.agg(
        F.coalesce(F.sum(F.col(COUNT) * F.col("leading")), F.lit(0)).alias("top"),
        F.coalesce(F.sum(F.col(COUNT) * remaining_labels), F.lit(0)).alias("rest"),
    )


def compute_histogram(counts: DataFrame, bins: int = 20) -> DataFrame:
    """Return (bin, lower, upper, frequency) for `bins` equal-width bins.

    Empty bins are omitted. The last bin includes its upper bound.
    """
    global_window = Window.partitionBy()
    low = F.min(COUNT).over(global_window)
    frequencies = build_frequency_table(counts).withColumns(
        {"low": low, "span": F.max(COUNT).over(global_window) - low}
    )
    low, span = F.col("low"), F.col("span")
    bin_index = F.coalesce(integer_divide((F.col(COUNT) - low) * bins, span), F.lit(0))
    bin_number = F.least(bin_index + 1, F.lit(bins)).cast("int")
    return frequencies.groupBy(
        bin_number.alias("bin"),
        (low + (bin_number - 1) * span / bins).alias("lower"),
        (low + bin_number * span / bins).alias("upper"),
    ).agg(F.sum("labels").alias("frequency"))


def compute_box_stats(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact quartiles (linear interpolation), Tukey whiskers and outliers per group."""
    quartiles = F.percentile(COUNT, [0.25, 0.5, 0.75], F.col("labels"))
    frequencies = build_frequency_table(counts, group_cols).withColumn(
        "quartiles", quartiles.over(Window.partitionBy(*group_cols))
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    fence_offset = (q3 - q1) * 1.5
    is_inlier = F.col(COUNT).between(q1 - fence_offset, q3 + fence_offset)
    return frequencies.groupBy(*group_cols).agg(
        F.sum("labels").alias("n"),
        F.min(COUNT).alias("min"),
        F.max(q1).alias("q1"),
        F.max(median).alias("median"),
        F.max(q3).alias("q3"),
        F.max(COUNT).alias("max"),
        F.min(F.when(is_inlier, F.col(COUNT))).alias("lower_whisker"),
        F.max(F.when(is_inlier, F.col(COUNT))).alias("upper_whisker"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("labels"))).alias("outliers"),
    )


def density(counts: DataFrame, points: int = 50) -> DataFrame:
    """Return (point, x, density) for a Gaussian KDE on a uniform grid, using Silverman's rule."""
    global_window = Window.partitionBy()
    value = F.col(COUNT)
    weight = F.col("labels")
    n = F.col("n")
    frequencies = build_frequency_table(counts).withColumns(
        {
            "n": F.sum(weight).over(global_window),
            "total": F.sum(value * weight).over(global_window),
            "low": F.min(value).over(global_window),
            "high": F.max(value).over(global_window),
        }
    )
    sum_of_squares = F.sum(weight * (value - F.col("total") / n) ** 2).over(
        global_window
    )
    silverman_bandwidth = 1.06 * F.sqrt(F.try_divide(sum_of_squares, n - 1)) * n**-0.2
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("width")
    grid = (
        frequencies.withColumn(
            "width", F.when(low < high, silverman_bandwidth).otherwise(1.0)
        )
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .withColumn("x", low + (F.col("point") - 1) * (high - low) / (points - 1))
    )
    kernel = F.exp(-0.5 * ((F.col("x") - value) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(math.tau)
    )
    estimate = F.sum(kernel * weight / n)
    return grid.groupBy("point", "x").agg(
        F.when(estimate < MIN_DENSITY, 0.0).otherwise(estimate).alias("density")
    )


def concentration(counts: DataFrame, label_col: str) -> DataFrame:
    """Add each label's `position` and `cumulative_percent`, in ascending order of patent count."""
    ordered = OrderedRows.of(counts, [COUNT, label_col])
    total = ordered.rows.agg(F.sum(COUNT)).scalar()
    cumulative = ordered.annotate(
        running_sum={"position": F.lit(1), "so_far": F.col(COUNT)}
    )
    return cumulative.rows.select(
        label_col,
        COUNT,
        "position",
        percent(F.col("so_far"), total).alias("cumulative_percent"),
    )


def build_country_hierarchy(counts: DataFrame, n: int = LEADERBOARD_ROWS) -> DataFrame:
    """Return (level, country, patent_count) for the top `n` countries and their total.

    The total row has a null country.
    """
    return (
        leaders(counts, "country", n)
        .withColumn("level", F.lit("Countries"))
        .groupingSets([["level", "country"], ["level"]], "level", "country")
        .agg(F.sum(COUNT).alias(COUNT))
    )


def top_five_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the patent counts of the top five inventor and company names with all others."""
    corpus = Corpus.open(spark, data_dir)

    def compare_top_and_rest(counts: DataFrame, entity_label: str) -> DataFrame:
        sums = sum_top_and_rest(counts, 5).select(
            (F.col("top") + F.col("rest")).alias("total"),
            F.col("top").alias(f"Top 5 {entity_label}"),
            F.col("rest").alias(f"All Other {entity_label}"),
        )
        return sums.unpivot("total", None, "category", "patents").select(
            "category",
            "patents",
            percent(F.col("patents"), F.col("total")).alias("percentage"),
        )

    inventors = compare_top_and_rest(corpus.inventor_counts(), "Inventors")
    return union_by_name(
        [inventors, compare_top_and_rest(corpus.company_counts(), "Companies")]
    )


def country_distribution(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (15, 20, 30)
) -> DataFrame:
    """Return the top N countries for each N in `sizes`, with their share of the top N total.

    `top_n` identifies the chart, `max_count` sets its colour scale, and `countries` is the total
    number of countries with a patent.
    """
    # The unpartitioned window is small: one row per country.
    counts = Corpus.open(spark, data_dir).country_counts()
    counts = counts.withColumn("countries", F.count("*").over(Window.partitionBy()))
    top_countries = (
        top_n_with_position(counts, "country", max(sizes))
        .withColumn("top_n", F.explode(F.lit(list(sizes))))
        .where(F.col("position") <= F.col("top_n"))
    )
    chart_window = Window.partitionBy("top_n")
    return top_countries.select(
        "top_n",
        "country",
        COUNT,
        percent(F.col(COUNT), F.sum(COUNT).over(chart_window)).alias("percentage"),
        F.max(COUNT).over(chart_window).alias("max_count"),
        "countries",
    )


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries and a parent row with their total."""
    return build_country_hierarchy(Corpus.open(spark, data_dir).country_counts())


def inventor_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of patents per inventor name with 20 equal-width bins."""
    return compute_histogram(Corpus.open(spark, data_dir).inventor_counts())


def count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for patents per inventor name and per company name."""
    corpus = Corpus.open(spark, data_dir)
    counts = {"inventor": corpus.inventor_counts(), "company": corpus.company_counts()}
    return compute_box_stats(union_with_label("entity", counts), ["entity"])


def company_count_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of patents per company name at 50 points."""
    return density(Corpus.open(spark, data_dir).company_counts())


def concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative patent share over all inventor names, by ascending patent count."""
    return concentration(Corpus.open(spark, data_dir).inventor_counts(), "name")
