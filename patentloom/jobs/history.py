"""Patent version history (SCD Type 2) and point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.cleaning import ABSTRACT_PLACEHOLDER, INVALID_DATE_YEAR
from patentloom.model.corpus import Corpus
from patentloom.model.notices import NOTICE_ORDER, clean_notices
from patentloom.operators.frames import union_by_name
from patentloom.operators.ordering import OrderedRows
from patentloom.sources.published import write_parquet
from patentloom.sources.scratch import new_scratch_path


def build_version_history(patents: DataFrame, notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity interval per patent state.

    The original clean record has a null `valid_from`, and the latest version has a null
    `valid_to`. A notice that changes nothing does not create a version.
    """
    originals = patents.select(
        "patent_id", "title", "filing_date", F.lit(False).alias("withdrawn")
    )
    records = union_by_name([originals, clean_notices(notices).distinct()])
    state = F.struct("title", "filing_date", "withdrawn")
    versions = (
        OrderedRows.of(records, NOTICE_ORDER, group=["patent_id"])
        .annotate(previous={"former_state": state})
        .where(~state.eqNullSafe(F.col("former_state")))
        .annotate(
            running_sum={"version": F.lit(1)},
            following={"valid_to": F.col("issued_at")},
        )
    )
    return versions.rows.select(
        "patent_id",
        F.col("version").cast("int"),
        "title",
        "filing_date",
        "withdrawn",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Filter `build_version_history` output to non-withdrawn versions valid at a wall-clock time."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return history.where(has_started & not_expired & ~F.col("withdrawn"))


def patent_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the patent version history so that past reports can be reproduced."""
    path = f"{output_dir or new_scratch_path(spark, 'history')}/patent_history"
    corpus = Corpus.open(spark, data_dir)
    return write_parquet(
        build_version_history(corpus.patents, corpus.raw("patent_updates")), path
    )


def patents_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: str = "2026-07-15 00:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Return a snapshot of the patents table as of a wall-clock time, using the stored history."""
    history = patent_version_history(spark, data_dir, output_dir)
    year = F.coalesce(
        F.year(F.col("filing_date").cast("date")), F.lit(INVALID_DATE_YEAR)
    )
    return get_versions_as_of(history, datetime.fromisoformat(moment)).select(
        "patent_id",
        "title",
        F.lit(ABSTRACT_PLACEHOLDER).alias("abstract"),
        "filing_date",
        year.alias("year"),
    )
