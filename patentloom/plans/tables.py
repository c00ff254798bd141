"""Build, join and run SQL queries on the cleaned tables of a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.base import PatentModel
from patentloom.model.cleaning import with_location
from patentloom.model.corpus import TRIAL_ROW_LIMITS, Corpus
from patentloom.model.stored import StoredModel
from patentloom.operators.frames import union_with_label
from patentloom.operators.joins import skew_join
from patentloom.operators.ordering import head
from patentloom.sources.scratch import materialize, new_scratch_path

# Matches the start of a read-only metadata statement, skipping leading comments that have no
# nesting or line continuations.
_METADATA_STATEMENT_PATTERN = re.compile(
    r"(?:\s|--[^\r\n\\]*[\r\n]|/\*(?:(?!/\*|\*/).)*\*/)*(?:EXPLAIN|DESC|DESCRIBE|SHOW)\b",
    re.IGNORECASE | re.DOTALL,
)

DETAIL_COLUMNS = ("patent_id", "title", "inventor_name", "company_name")

YEAR_BY_COUNTRY_SQL = """
WITH credits AS (
    SELECT p.year, i.country, r.patent_id, r.inventor_id, c.company_id
    FROM patent_relationships r
    JOIN patents p USING (patent_id)
    JOIN inventors i USING (inventor_id)
    JOIN companies c USING (company_id)
)
SELECT year, country,
       count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT inventor_id) AS inventor_count,
       count(DISTINCT company_id) AS company_count
FROM credits
GROUP BY year, country
"""


def clean_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per patent, with title, date and year (0 without a valid date)."""
    return Corpus.open(spark, data_dir).patents


def clean_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per inventor, with full name and the country of their first record."""
    return Corpus.open(spark, data_dir).inventors


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per company, with the name from its first record."""
    return Corpus.open(spark, data_dir).companies


def build_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every inventor of a patent with every company that owns it."""
    return Corpus.open(spark, data_dir).patent_relationships


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country of each inventor record's location without dropping or duplicating rows."""
    corpus = Corpus.open(spark, data_dir)
    with_country = with_location(corpus.inventor_records, corpus.places)
    return with_country.select(
        "line_no", "patent_id", "inventor_id", "location_id", "country"
    )


def head_of_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patent, inventor and assignee rows used in a trial run, numbered in file order."""
    corpus = Corpus.open(spark, data_dir)
    trial_rows = {
        table: head(corpus.raw(table), TRIAL_ROW_LIMITS[table]).select(
            "position", "line_no", "patent_id"
        )
        for table in ("raw_patents", "raw_inventors", "raw_assignees")
    }
    return union_with_label("source", trial_rows)


def patent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each patent in the patents table to its inventor and company names."""
    corpus = Corpus.open(spark, data_dir)
    inventors = corpus.inventor_names.withColumnRenamed("name", "inventor_name")
    companies = corpus.companies.withColumnRenamed("name", "company_name")
    with_names = skew_join(corpus.patent_relationships, inventors, "inventor_id")
    with_names = skew_join(with_names, companies, "company_id")
    # Titles are the widest column, so join them last to keep them out of further shuffles.
    return skew_join(with_names, corpus.patents, "patent_id").select(
        "patent_id",
        "inventor_id",
        "company_id",
        "title",
        "inventor_name",
        "company_name",
    )


def get_first_details(model: PatentModel, n: int = 10) -> DataFrame:
    """Return the first `n` rows of the four-table join, sorted ascending by `DETAIL_COLUMNS`.

    These rows can only come from the first `n` linked patents in the patents table and their first
    `n` inventors and companies. Limiting the inputs first bounds the join size, regardless of how
    many inventors or companies a patent has.
    """
    first_ids = [
        row.patent_id for row in model.complete_patents().orderBy("patent_id").take(n)
    ]
    is_selected = F.col("patent_id").isin(first_ids)

    def get_entity_names(join_key: str, names: DataFrame, output_col: str) -> DataFrame:
        links = materialize(model.linked(join_key).where(is_selected).distinct())
        # Spark pushes the semi-join down to the scan, so only the matching entities are cleaned.
        with_names = links.join(names.join(links, join_key, "left_semi"), join_key)
        entity_names = with_names.select("patent_id", F.col("name").alias(output_col))
        return F.broadcast(entity_names.orderBy("patent_id", output_col).limit(n))

    return (
        model.patents.where(is_selected)
        .join(
            get_entity_names("inventor_id", model.inventor_names, "inventor_name"),
            "patent_id",
        )
        .join(
            get_entity_names("company_id", model.companies, "company_name"), "patent_id"
        )
        .select(*DETAIL_COLUMNS)
        .orderBy(*DETAIL_COLUMNS)
        .limit(n)
    )


def run_sql(spark: SparkSession, model: PatentModel, statement: str) -> DataFrame:
    """Register the four tables as temporary views and run a read-only SQL query on them.

    `EXPLAIN`, `DESCRIBE` and `SHOW` are also supported. DDL and DML statements raise
    `ParseException` and are not executed.
    """
    for name, table in model.tables().items():
        table.createOrReplaceTempView(name)
    # Spark runs commands eagerly, so validate with DESCRIBE QUERY, which only accepts queries.
    if not _METADATA_STATEMENT_PATTERN.match(statement):
        spark.sql(f"DESCRIBE QUERY {statement}")
    return spark.sql(statement)


def sql_on_tables(
    spark: SparkSession, data_dir: str, statement: str = YEAR_BY_COUNTRY_SQL
) -> DataFrame:
    """Run a SQL query on the four tables; the default returns counts per year and country.

    The tables are materialized first so Spark has size statistics and can split skewed join keys.
    To run multiple queries, load the model once and use `run_sql`.
    """
    model = StoredModel.load(
        spark, new_scratch_path(spark, "tables"), Corpus.open(spark, data_dir)
    )
    return run_sql(spark, model, statement)
