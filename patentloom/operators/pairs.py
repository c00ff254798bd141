"""Generate pairs of members that share a group, for queries whose output is pairwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import (
    find_oversized_groups,
    skew_join,
    force_repartition,
)


def generate_member_pairs(
    memberships: DataFrame, group: str, member: str, tile_rows: int = 256
) -> DataFrame:
    """Return (group, low, high) for every unordered pair of members within a group.

    Memberships must be distinct and non-null.

    A large group is hashed into tiles of about `tile_rows` members, and each pair of tiles forms a
    separate cell. No task holds more than two tiles of a group, so pair generation for a skewed
    group is distributed across the cluster. A group of ordinary size is a single cell.
    """
    oversized, oversized_count = find_oversized_groups(memberships, group, tile_rows)
    num_tiles = F.col("tiles")
    own_tile = F.col("home")
    other_tile = F.col("away")
    with_tile_counts = memberships.withColumn("tiles", F.lit(1))
    if oversized_count:
        with_tile_counts = skew_join(memberships, oversized, group, "left").fillna(
            1, "tiles"
        )
    replicated = with_tile_counts.select(
        group,
        F.col(member).alias("member"),
        F.pmod(F.xxhash64(member), num_tiles).alias("home"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("away"),
    ).withColumns(
        {
            "row": F.least(own_tile, other_tile),
            "column": F.greatest(own_tile, other_tile),
        }
    )
    if oversized_count:
        replicated = force_repartition(replicated, group, "row", "column")
    cells = replicated.groupBy(group, "row", "column").agg(
        F.collect_list(F.when(own_tile <= other_tile, F.col("member"))).alias("ones"),
        F.collect_list(F.when(own_tile >= other_tile, F.col("member"))).alias("others"),
    )
    return (
        cells.withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .where((F.col("row") != F.col("column")) | (F.col("one") < F.col("other")))
        .select(
            group,
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
    )


def count_shared_groups(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Count the groups that each pair of members shares, and each member's total groups.

    Returns (low, high, shared, low_groups, high_groups).
    """
    pairs = generate_member_pairs(memberships, group, member).groupBy("low", "high")
    pair_counts = pairs.agg(F.count("*").alias("shared"))
    groups_per_member = memberships.groupBy(member).count()
    for side in ("low", "high"):
        pair_counts = skew_join(
            pair_counts, groups_per_member.toDF(side, f"{side}_groups"), side
        )
    return pair_counts
