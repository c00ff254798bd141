"""Equi-joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from patentloom.operators.frames import (
    ColumnNames,
    as_column_names,
    select_non_null,
    union_by_name,
)
from patentloom.operators.partitions import Partitioner
from patentloom.sources.scratch import materialize_counted

# Maximum row count for broadcasting a narrow table, equivalent to tens of megabytes.
BROADCAST_ROWS = 500_000

# A cheap one-to-one expression for each join key type.
_SURROGATE_KEY_EXPRS = {
    "string": "binary(`{}`)",
    "int": "~bigint(`{}`)",
    "bigint": "~bigint(`{}`)",
}


def skew_join(
    left: DataFrame, right: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Build an inner, left, semi or anti join whose skewed partitions AQE can split.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A regular join just after or before an
    aggregation on the join key violates these conditions and sends the hot key to a single task.
    Joining on a temporary surrogate key forces dedicated shuffles for the join. A side that Spark
    measures as small is still broadcast instead.
    """
    keys = as_column_names(on)
    dtypes = dict(right.dtypes)
    surrogate_keys = {
        f"_on_{key}": F.expr(_SURROGATE_KEY_EXPRS[dtypes[key]].format(key))
        for key in keys
    }
    keyed_right = right.withColumns(surrogate_keys).drop(*keys)
    return (
        left.withColumns(surrogate_keys)
        .join(keyed_right, list(surrogate_keys), how)
        .drop(*surrogate_keys)
    )


def materialize_for_join(narrow_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count a narrow table, adding a broadcast hint if within `BROADCAST_ROWS`."""
    df, count = materialize_counted(narrow_df)
    return (F.broadcast(df) if count <= BROADCAST_ROWS else df), count


def adaptive_broadcast_join(
    rows: DataFrame, narrow_df: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Apply `skew_join`, broadcasting `narrow_df` if small to avoid shuffling the wide `rows`."""
    return skew_join(rows, materialize_for_join(narrow_df)[0], on, how)


def semi_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` exists in `lookup_df`, which may contain duplicate keys."""
    return skew_join(rows, lookup_df.select(key).distinct(), key, "left_semi")


def intersect_keys(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Return the distinct non-null keys found in every table, using one aggregation and no join."""
    tagged = union_by_name(
        select_non_null(df, key).withColumn("seen", F.lit(1 << bit))
        for bit, df in enumerate(tables)
    )
    bitmasks = tagged.groupBy(key).agg(F.bit_or("seen").alias("seen"))
    return bitmasks.where(F.bit_count("seen") == len(tables)).select(key)


def find_oversized_groups(
    rows: DataFrame, key: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return (key, tiles) for keys with more than `tile_rows` rows, and the number of such keys."""
    tile_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")
    )
    return materialize_for_join(tile_counts.where(F.col("tiles") > 1))


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with a fixed count to prevent AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 512
) -> DataFrame:
    """Deduplicate and join two tables, spreading keys with a large fan-out across many tasks.

    AQE detects skew by input size, so it misses keys with few input rows but a huge join output.
    Both sides of such a key are salted by hash into tiles of about `tile_rows` rows, and each pair
    of left and right tiles is joined separately. Rows with other keys are not replicated.
    """
    sides = {"left_tile": left, "right_tile": right}
    tagged = union_by_name(
        df.select(key, F.lit(1).alias(side)) for side, df in sides.items()
    )
    sizes = tagged.groupBy(key).agg(
        *[(F.count(side) / tile_rows).alias(side) for side in sides]
    )
    # An unmatched key produces no output, but may still have too many rows for a single task.
    is_skewed = (F.col("left_tile") * F.col("right_tile") > 1) | (
        F.greatest(*sides) > tile_rows
    )
    tile_count_cols = [F.greatest(F.ceil(side), F.lit(1)).alias(side) for side in sides]
    observation = Observation()
    sizes = sizes.observe(
        observation, F.sum(F.col("left_tile") + F.col("right_tile")).alias("tiles")
    )
    tile_counts, skewed_key_count = materialize_for_join(
        sizes.where(is_skewed).select(key, *tile_count_cols)
    )
    if not skewed_key_count:
        # Shuffle each side by key once, for both the deduplication and the join.
        partitioner = Partitioner(
            left.sparkSession, round((observation.get.get("tiles") or 0) * tile_rows)
        )
        return (
            partitioner.by(left, key)
            .distinct()
            .join(partitioner.by(right, key).distinct(), key)
        )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        salted = (
            skew_join(df.distinct(), tile_counts, key, "left")
            .fillna(1, list(sides))
            .withColumn(side, F.pmod(F.xxhash64(*df.columns), F.col(side)))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
        )
        return force_repartition(salted, key, *sides)

    salted_left = salt_and_replicate("left_tile", "right_tile")
    salted_right = salt_and_replicate("right_tile", "left_tile")
    return salted_left.join(salted_right, [key, *sides]).drop(*sides)
