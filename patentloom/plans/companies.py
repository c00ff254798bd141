"""Company portfolios, and entity resolution across company name variants and ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.text import spelling_key
from patentloom.model.base import count_patents
from patentloom.model.corpus import Corpus
from patentloom.operators.components import connected_components, assign_group_ids
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.frames import select_non_null
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import COUNT
from patentloom.operators.spelling import find_one_edit_pairs
from patentloom.sources.scratch import materialize


def get_company_codes(corpus: Corpus, level: str) -> DataFrame:
    """Return distinct (patent_id, company_id, level) rows for a CPC level such as 'cpc_section'."""
    return skew_join(
        corpus.company_links.distinct(), corpus.cpc_codes(level), "patent_id"
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's patents, inventors, active years and most frequent CPC section.

    All of a company's patents are counted, with or without an inventor. The year range covers only
    dated patents. Ties for the main section go to the section that sorts first.
    """
    corpus = Corpus.open(spark, data_dir)
    portfolios = (
        skew_join(
            corpus.company_links.distinct(), corpus.patent_dates, "patent_id", "left"
        )
        .groupBy("company_id")
        .agg(
            F.count("*").alias(COUNT),
            F.year(F.min("granted")).alias("first_year"),
            F.year(F.max("granted")).alias("last_year"),
        )
    )
    inventor_counts = corpus.patent_relationships.groupBy("company_id").agg(
        F.count_distinct("inventor_id").alias("inventor_count")
    )
    frequency_order = F.struct(-F.col("count"), "cpc_section")
    main_sections = (
        get_company_codes(corpus, "cpc_section")
        .groupBy("company_id", "cpc_section")
        .count()
        .groupBy("company_id")
        .agg(F.min_by("cpc_section", frequency_order).alias("main_section"))
    )
    profiles = corpus.companies
    for metrics in (portfolios, inventor_counts, main_sections):
        profiles = profiles.join(metrics, "company_id", "left")
    return profiles.fillna(0, [COUNT, "inventor_count"]).select(
        "company_id",
        "name",
        COUNT,
        "inventor_count",
        "first_year",
        "last_year",
        "main_section",
    )


def company_name_near_matches(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """Find company names at edit distance one, ignoring ASCII case, spaces and punctuation.

    Normalized keys shorter than `min_length` are excluded, since they are often one edit apart by
    chance. Each key is reported with its minimum company id.
    """
    names = keep_first_per_key(
        Corpus.open(spark, data_dir).assignee_records, "company_id"
    )
    keys = (
        names.groupBy(spelling_key("name").alias("key"))
        .agg(F.min("company_id").alias("company_id"))
        .where(F.length("key") >= min_length)
    )
    return find_one_edit_pairs(keys, "key", "company_id")


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids into connected components by shared name, and count each group's patents.

    Two ids are connected if any of their records have the same name, ignoring ASCII case, spaces
    and punctuation. Each group is identified by its minimum company id.
    """
    corpus = Corpus.open(spark, data_dir)
    names = select_non_null(corpus.assignee_records, "company_id", "name").distinct()
    keys = names.select("company_id", spelling_key("name").alias("key")).where(
        F.col("key") != ""
    )
    company_ids = select_non_null(corpus.assignee_records, "company_id").distinct()
    components = connected_components(keys, "key", "company_id")
    groups = materialize(
        assign_group_ids(company_ids, components, "company_id", "group")
    )
    patent_counts = count_patents(
        skew_join(corpus.company_links, groups, "company_id"), "group_id"
    )
    with_counts = skew_join(
        groups, patent_counts.toDF("group_id", "group_patents"), "group_id", "left"
    )
    return with_counts.fillna(0, "group_patents")
