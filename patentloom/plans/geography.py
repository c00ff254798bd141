"""Patent metrics by location and country, including cross-border collaboration and ownership."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import is_report_year
from patentloom.functions.ratios import percent
from patentloom.functions.text import UNKNOWN
from patentloom.model.cleaning import with_location
from patentloom.model.corpus import Corpus
from patentloom.operators.frames import select_non_null
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import generate_member_pairs
from patentloom.operators.ranking import COUNT, with_rank_and_total
from patentloom.sources.scratch import materialize


def get_patent_countries(corpus: Corpus) -> DataFrame:
    """Return distinct (patent_id, country) pairs for inventors with a known country."""
    country_links = skew_join(
        corpus.inventor_links, corpus.known_countries, "inventor_id"
    )
    return country_links.select("patent_id", "country").distinct()


def country_fractional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional counts per country, splitting each patent evenly among its inventors.

    Fractional counts sum to the total number of patents. `patent_count` counts each patent in full,
    and `sole_count` counts patents with no inventor from another country. Patents without a company
    are included, and 'Unknown' is treated as a country.
    """
    corpus = Corpus.open(spark, data_dir)
    country_links = skew_join(
        corpus.inventor_links.distinct(), corpus.inventors, "inventor_id"
    )
    # Aggregate first so each window partition has one row per country, regardless of team size.
    inventor_counts = (
        country_links.groupBy("patent_id", "country")
        .agg(F.count("*").alias("inventors"))
        .withColumn("team", F.sum("inventors").over(Window.partitionBy("patent_id")))
    )
    return inventor_counts.groupBy("country").agg(
        F.sum(F.col("inventors") / F.col("team")).alias("fractional_count"),
        F.count("*").alias(COUNT),
        F.count_if(F.col("inventors") == F.col("team")).alias("sole_count"),
    )


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-invented patents per year and country pair.

    Only known countries and report years are included. A patent with three countries contributes to
    three pairs.
    """
    corpus = Corpus.open(spark, data_dir)
    pairs = generate_member_pairs(get_patent_countries(corpus), "patent_id", "country")
    return (
        skew_join(pairs, corpus.patent_years.where(is_report_year()), "patent_id")
        .groupBy(
            "year", F.col("low").alias("country_a"), F.col("high").alias("country_b")
        )
        .agg(F.count("*").alias(COUNT))
    )


def cross_border_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents by inventor country and owner country.

    The owner country comes from the assignee record for that patent. `percentage` is the owner
    country's share of the inventor country's total. Unknown countries are excluded on both sides.
    """
    corpus = Corpus.open(spark, data_dir)
    owners = select_non_null(
        corpus.raw("raw_assignees"), "patent_id", "assignee_id", "location_id"
    )
    owner_countries = (
        with_location(owners, corpus.places)
        .where(F.col("country") != UNKNOWN)
        .select("patent_id", F.col("country").alias("owner_country"))
        .distinct()
    )
    counts = (
        skew_join(get_patent_countries(corpus), owner_countries, "patent_id")
        .groupBy(F.col("country").alias("inventor_country"), "owner_country")
        .agg(F.count("*").alias(COUNT))
    )
    inventor_country_total = F.sum(COUNT).over(Window.partitionBy("inventor_country"))
    return counts.withColumn(
        "percentage", percent(F.col(COUNT), inventor_country_total)
    )


def country_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's share of a country's patents divided by its global share.

    A value above 1 means the country specialises in that field.
    """
    corpus = Corpus.open(spark, data_dir)
    counts = (
        skew_join(get_patent_countries(corpus), corpus.wipo_fields, "patent_id")
        .groupBy("country", "wipo_field_title")
        .agg(F.count("*").alias(COUNT))
    )
    # These windows process one row per country and field, regardless of the number of patents.
    country_total = F.sum(COUNT).over(Window.partitionBy("country"))
    field_total = F.sum(COUNT).over(Window.partitionBy("wipo_field_title"))
    total = F.sum(COUNT).over(Window.partitionBy())
    return counts.withColumn(
        "specialisation", (F.col(COUNT) / country_total) / (field_total / total)
    )


def location_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents and inventors per location, and rank locations within each country.

    Each record uses its own location, so an inventor who moved is counted in both locations.
    """
    corpus = Corpus.open(spark, data_dir)
    location_counts = (
        corpus.inventor_records.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.count_distinct("patent_id").alias(COUNT),
            F.count_distinct("inventor_id").alias("inventor_count"),
        )
    )
    hubs = materialize(with_location(location_counts, corpus.places))
    return with_rank_and_total(hubs, ["country"]).select(
        "location_id", "city", "country", COUNT, "inventor_count", "rank"
    )
