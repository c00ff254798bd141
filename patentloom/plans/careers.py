"""Inventor activity over time, keyed by inventor id and limited to patents with a valid date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.text import UNKNOWN
from patentloom.model.cleaning import with_location
from patentloom.model.corpus import Corpus
from patentloom.operators.frames import select_non_null
from patentloom.operators.joins import skew_join
from patentloom.operators.ordering import OrderedRows


def inventor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each inventor's patent count, date range, longest yearly streak and longest gap."""
    corpus = Corpus.open(spark, data_dir)
    # Aggregate to one row per day to bound the window partition size, even for prolific inventors.
    daily_counts = (
        skew_join(corpus.inventor_links.distinct(), corpus.patent_dates, "patent_id")
        .groupBy("inventor_id", "granted")
        .agg(F.count("*").alias("patents"))
    )
    window = Window.partitionBy("inventor_id").orderBy("granted")
    year = F.year("granted")
    is_first_grant = F.isnull("previous")
    year_diff = year - F.year("previous")
    streak_start = F.max(F.when(is_first_grant | (year_diff > 1), year)).over(window)
    with_streaks = daily_counts.withColumn(
        "previous", F.lag("granted").over(window)
    ).withColumn("streak", year - streak_start + 1)
    gap_days = F.coalesce(
        F.datediff("granted", "previous"), F.when(F.col("patents") > 1, 0)
    )
    return with_streaks.groupBy("inventor_id").agg(
        F.sum("patents").alias("patent_count"),
        F.min("granted").alias("first_date"),
        F.max("granted").alias("last_date"),
        F.count_if(is_first_grant | (year_diff > 0)).cast("int").alias("active_years"),
        F.max("streak").alias("longest_streak"),
        F.max(gap_days).alias("longest_gap_days"),
    )


def inventor_company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patents where an inventor's company differs from the one on their previous patent.

    Only patents with a single owner are included, since co-ownership does not identify an employer.
    """
    corpus = Corpus.open(spark, data_dir)
    sole_owners = (
        corpus.company_links.groupBy("patent_id")
        .agg(_single_value_or_null("company_id").alias("to_company_id"))
        .where(F.isnotnull("to_company_id"))
    )
    patents = sole_owners.join(corpus.patent_dates, "patent_id").select(
        "patent_id", F.col("granted").alias("moved_on"), "to_company_id"
    )
    affiliations = skew_join(corpus.inventor_links.distinct(), patents, "patent_id")
    history = OrderedRows.of(
        affiliations, ["moved_on", "patent_id"], group=["inventor_id"]
    )
    return (
        history.annotate(previous={"from_company_id": F.col("to_company_id")})
        .rows.where(F.col("from_company_id") != F.col("to_company_id"))
        .select(
            "inventor_id", "patent_id", "moved_on", "from_company_id", "to_company_id"
        )
    )


def inventor_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventor moves between countries, based on the location recorded on each patent.

    A move is a change of country between an inventor's consecutive grant dates with a known
    country. Dates with multiple countries are skipped, since their order is ambiguous.
    """
    corpus = Corpus.open(spark, data_dir)
    records = select_non_null(
        corpus.inventor_records, "patent_id", "inventor_id", "location_id"
    )
    with_country = with_location(records, corpus.places).where(
        F.col("country") != UNKNOWN
    )
    daily_countries = (
        skew_join(with_country, corpus.patent_dates, "patent_id")
        .groupBy("inventor_id", "granted")
        .agg(_single_value_or_null("country").alias("to_country"))
        .where(F.isnotnull("to_country"))
    )
    window = Window.partitionBy("inventor_id").orderBy("granted")
    return (
        daily_countries.withColumn("from_country", F.lag("to_country").over(window))
        .where(F.col("from_country") != F.col("to_country"))
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("inventor_id").alias("inventors"),
        )
    )


def _single_value_or_null(column: str) -> Column:
    """Return a group's only value, or null if it has several. Cheaper than a distinct count."""
    return F.when(F.min(column) == F.max(column), F.min(column))
