"""Rank labels by count without a single-partition sort of all labels.

Most results are derived from the frequency table, which has one row per distinct count. Fewer than
sqrt(2n) + 1 distinct non-negative integers can sum to at most n, so a trillion links give at most
1.5 million rows, and a window over that table is safe at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join

COUNT = "patent_count"
LEADERBOARD_ROWS = 10


def leaderboard_order(label: str) -> list[Column]:
    """Return the sort order: count descending, with ties broken by label descending."""
    return [F.desc(COUNT), F.desc(label)]


def leaders(counts: DataFrame, label: str, n: int = LEADERBOARD_ROWS) -> DataFrame:
    """Return the top `n` rows in leaderboard order. Each task emits only its local top `n`."""
    return counts.orderBy(*leaderboard_order(label)).limit(n)


def top_n_with_position(
    counts: DataFrame, label: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top `n` rows with a unique, 1-based `position` as the first column."""
    position = F.row_number().over(Window.orderBy(*leaderboard_order(label)))
    return leaders(counts, label, n).select(position.alias("position"), "*")


def top_n_per_group(
    counts: DataFrame, group: str, label: str, n: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return each group's top `n` rows with `position`. The limit applies before the shuffle."""
    position = F.row_number().over(
        Window.partitionBy(group).orderBy(*leaderboard_order(label))
    )
    return counts.withColumn("position", position).where(F.col("position") <= n)


def top_two_per_group(df: DataFrame, group: str, *order_cols: str) -> DataFrame:
    """Return (group, best, runner_up): each group's top two rows, as structs of `order_cols`.

    Two rows are enough to find, for any member, the best of the *other* members in its group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group).orderBy(*map(F.desc, order_cols))
    )
    ranked = df.withColumn("place", row_number).where(F.col("place") <= 2)
    agg_exprs = [
        F.max(F.when(F.col("place") == rank, F.struct(*order_cols))) for rank in (1, 2)
    ]
    return ranked.groupBy(group).agg(*agg_exprs).toDF(group, "best", "runner_up")


def build_frequency_table(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count how many `labels` have each distinct count, per group."""
    return counts.groupBy(*group_cols, COUNT).agg(F.count("*").alias("labels"))


def labels_ahead(group_cols: Sequence[str] = ()) -> Column:
    """Return the number of labels with a higher count, for each frequency table row."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc(COUNT))
    return F.sum("labels").over(window) - F.col("labels")


def labels_in_top(k: int, group_cols: Sequence[str] = ()) -> Column:
    """Return how many of each frequency table row's labels are in the top `k`."""
    return F.least("labels", F.greatest(k - labels_ahead(group_cols), F.lit(0)))


def with_rank_and_total(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add `rank` and the `total` of all counts, per group. Tied rows share a rank."""
    ranks = build_frequency_table(counts, group_cols).select(
        *group_cols,
        COUNT,
        (labels_ahead(group_cols) + 1).cast("int").alias("rank"),
        F.sum(F.col(COUNT) * F.col("labels"))
        .over(Window.partitionBy(*group_cols))
        .alias("total"),
    )
    return skew_join(counts, ranks, [*group_cols, COUNT], "left")
