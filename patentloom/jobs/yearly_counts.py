"""Maintain yearly counts incrementally from the changes to a versioned patents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.frames import union_by_name
from patentloom.sources.versioned import NO_VERSION, VersionedTable

SCHEMA = (
    "year int, count_before bigint, added bigint, removed bigint, count_after bigint"
)


def open_yearly_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of patent counts per year, including the deltas from the latest refresh."""
    return VersionedTable(spark, path, SCHEMA, ["year"])


def refresh_counts(counts: VersionedTable, patents: VersionedTable) -> None:
    """Update `counts` to the latest version of `patents`, where withdrawn rows have a null `year`.

    Counts are written under the patents version they reflect, which acts as a high-water mark. A
    refresh applies exactly the changes since that version, and is a no-op if already up to date.
    """
    counts_version = counts.latest_version()
    latest_version = patents.latest_version()
    if counts_version == latest_version:
        return
    changes = (
        patents.read(latest_version)
        if counts_version == NO_VERSION
        else patents.changed(counts_version, latest_version)
    )
    previous_years = patents.matching(changes, counts_version).selectExpr(
        "patent_id", "year AS former_year"
    )
    counts.replace(
        _apply_count_deltas(
            counts.read(counts_version),
            changes.join(previous_years, "patent_id", "left"),
        ),
        latest_version,
    )


def _apply_count_deltas(counts: DataFrame, changes: DataFrame) -> DataFrame:
    year_changes = changes.where(
        ~F.col("year").eqNullSafe(F.col("former_year"))
    ).select(F.col("year").alias("added"), F.col("former_year").alias("removed"))
    counts_and_deltas = union_by_name(
        [
            counts.select("year", F.col("count_after").alias("carried")),
            year_changes.unpivot([], None, "move", "year").where(
                F.col("year").isNotNull()
            ),
        ]
    )
    count_before = F.coalesce(F.sum("carried"), F.lit(0))
    added = F.count_if(F.col("move") == "added")
    removed = F.count_if(F.col("move") == "removed")
    updated_counts = counts_and_deltas.groupBy("year").agg(
        count_before.alias("count_before"),
        added.alias("added"),
        removed.alias("removed"),
        (count_before + added - removed).alias("count_after"),
    )
    return updated_counts.where(
        (F.col("count_before") > 0) | (F.col("count_after") > 0)
    )
