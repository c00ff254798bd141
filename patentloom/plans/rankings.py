"""Leaderboards of inventors, companies and countries, by distinct linked patents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import (
    FIRST_REPORT_YEAR,
    LAST_REPORT_YEAR,
    is_report_year,
)
from patentloom.functions.ratios import percent, rounded_percent
from patentloom.model.base import count_patents
from patentloom.model.corpus import Corpus
from patentloom.model.figures import Figures
from patentloom.operators.frames import union_by_name
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import (
    COUNT,
    LEADERBOARD_ROWS,
    leaders,
    top_n_per_group,
    top_n_with_position,
    with_rank_and_total,
)
from patentloom.sources.scratch import materialize


def top_inventors(
    spark: SparkSession, data_dir: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` inventor names by patent count."""
    return leaders(Corpus.open(spark, data_dir).inventor_counts(), "name", n)


def top_companies(
    spark: SparkSession, data_dir: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` company names by patent count; 'Unknown' is ranked like any other name."""
    return leaders(Corpus.open(spark, data_dir).company_counts(), "name", n)


def top_countries(
    spark: SparkSession, data_dir: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` known inventor countries by patent count."""
    return leaders(Corpus.open(spark, data_dir).country_counts(), "country", n)


def top_n_with_overall_share(
    counts: DataFrame, label_col: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` labels with their `percentage` of the grand total, rounded half up."""
    # The rollup adds a grand total row with a null label, which always sorts first.
    with_total = counts.rollup(label_col).agg(F.sum(COUNT).alias(COUNT))
    top_n = with_total.orderBy(F.desc(COUNT), F.desc_nulls_first(label_col)).limit(
        n + 1
    )
    share = rounded_percent(F.col(COUNT), F.max(COUNT).over(Window.partitionBy()))
    return top_n.withColumn("percentage", share).where(F.col(label_col).isNotNull())


def top_n_with_relative_share(
    counts: DataFrame, label_col: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` labels with a unique `rank` and their `percentage` of the top `n` total.

    Percentages are rounded half to even.
    """
    total = F.sum(COUNT).over(Window.partitionBy())
    return top_n_with_position(counts, label_col, n).select(
        label_col,
        COUNT,
        rounded_percent(F.col(COUNT), total, halves_to_even=True).alias("percentage"),
        F.col("position").alias("rank"),
    )


def top_n_with_rank(
    counts: DataFrame, label_col: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` labels with their `rank`; ties share a rank.

    Limiting before ranking is safe because any row that outranks a top `n` row is in the top `n`.
    """
    rank = F.rank().over(Window.orderBy(F.desc(COUNT)))
    return leaders(counts, label_col, n).withColumn("rank", rank)


def inventor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventor names with their percentage of the total across all names."""
    return top_n_with_overall_share(
        Corpus.open(spark, data_dir).inventor_counts(), "name"
    )


def inventor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventor names with their rank; ties share a rank."""
    return top_n_with_rank(Corpus.open(spark, data_dir).inventor_counts(), "name")


def leaderboard_share_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventor names with a unique rank and their share of the top ten total."""
    return top_n_with_relative_share(
        Corpus.open(spark, data_dir).inventor_counts(), "name"
    )


def full_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, rank and share of every inventor name, company name and country.

    Ties share a `rank`. `percentage` is a label's share of the total for its entity type.
    """
    counts = materialize(Corpus.open(spark, data_dir).entity_counts())
    return with_rank_and_total(counts, ["entity"]).select(
        "entity",
        "label",
        COUNT,
        "rank",
        percent(F.col(COUNT), F.col("total")).alias("percentage"),
    )


def top_companies_per_year(
    spark: SparkSession, data_dir: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` company names per year with their overall position in the previous year.

    To avoid a full sort of each year, the previous position is computed only for the top `n` names,
    as one plus the number of names ranked above them.
    """
    corpus = Corpus.open(spark, data_dir)
    in_range = F.col("year").between(FIRST_REPORT_YEAR - 1, LAST_REPORT_YEAR)
    with_year = skew_join(
        corpus.linked("company_id"), corpus.patent_years.where(in_range), "patent_id"
    )
    with_names = skew_join(with_year, corpus.companies, "company_id")
    counts = materialize(count_patents(with_names, "year", "name"))
    top_n = top_n_per_group(counts.where(is_report_year()), "year", "name", n)

    # Each broadcast side has at most n rows per report year.
    previous_counts = counts.select(
        (F.col("year") + 1).alias("year"),
        "name",
        F.struct(COUNT, "name").alias("standing"),
    )
    top_n_previous_counts = previous_counts.join(
        F.broadcast(top_n), ["year", "name"], "left_semi"
    )
    previous_positions = (
        previous_counts.select("year", F.col("standing").alias("rival"))
        .join(F.broadcast(top_n_previous_counts), "year")
        .groupBy("year", "name")
        .agg(
            F.count_if(F.col("rival") >= F.col("standing"))
            .cast("int")
            .alias("previous_position")
        )
    )
    return top_n.join(F.broadcast(previous_positions), ["year", "name"], "left").select(
        "year", "position", "name", COUNT, "previous_position"
    )


def summarize(stats: Figures, recent_years: int = 5) -> DataFrame:
    """Return (section, label, value) for the totals, top label per entity type and latest years."""
    totals = [
        F.struct(F.lit(name), F.lit(n).cast("bigint"))
        for name, n in stats.totals.items()
    ]
    one_row = stats.years.sparkSession.range(1, numPartitions=1)
    years = stats.years.orderBy(F.desc("year")).limit(recent_years)
    top_per_entity = stats.leaders.where(F.col("position") == 1)
    sections = [
        one_row.select(F.lit("total"), F.inline(F.array(*totals))),
        top_per_entity.select(F.concat(F.lit("top_"), "entity"), "label", COUNT),
        years.select(F.lit("year"), F.col("year").cast("string"), COUNT),
    ]
    return union_by_name(df.toDF("section", "label", "value") for df in sections)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run summary: totals, the top label per entity type and the last five years."""
    return summarize(Figures.of(Corpus.open(spark, data_dir)))
