"""Window functions over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.sources.scratch import materialize

Values = Mapping[str, Column]
_NO_VALUES: Values = MappingProxyType({})


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted by group and sort key, and range-partitioned into evenly sized slices.

    A regular window processes each group in a single task. Here a large group spans many slices,
    windows run per slice, and one summary row per slice propagates lag/lead values and running
    sums across slice boundaries.
    """

    sliced: DataFrame
    group: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], group: Sequence[str] = ()
    ) -> OrderedRows:
        """Sort and slice `df`. Rows that tie on `order_by` share a slice, in arbitrary order."""
        sorted_df = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
            *group, *order_by
        )
        slice_id = F.spark_partition_id()
        row_id = F.monotonically_increasing_id()
        ordered = cls.presliced(sorted_df, slice_id, row_id, group)
        # Range boundaries are sampled, so materialize to keep them consistent in later steps.
        return replace(ordered, sliced=materialize(ordered.sliced))

    @classmethod
    def presliced(
        cls, df: DataFrame, slice_id: Column, row_id: Column, group: Sequence[str] = ()
    ) -> OrderedRows:
        """Wrap rows that have a unique `row_id` and a per-task `slice_id` increasing with it."""
        return cls(df.withColumns({"_slice": slice_id, "_place": row_id}), tuple(group))

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal ones."""
        return self.sliced.drop("_slice", "_place")

    def numbered(self, name: str) -> DataFrame:
        """Return the rows with a unique ID column that increases in sort order, with gaps."""
        return self.sliced.withColumn(name, F.col("_place")).drop("_slice", "_place")

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by `condition`, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def annotate(
        self,
        *,
        previous: Values = _NO_VALUES,
        following: Values = _NO_VALUES,
        latest: Values = _NO_VALUES,
        running_sum: Values = _NO_VALUES,
    ) -> OrderedRows:
        """Add named window columns computed within each group.

        Args:
            previous: Values from the previous row (lag); null in the first row.
            following: Values from the next row (lead); null in the last row.
            latest: Values to forward-fill with the last non-null value.
            running_sum: Values to sum cumulatively; must not be null.
        """
        slice_window = Window.partitionBy("_slice", *self.group).orderBy("_place")
        prev_slice = F.col("_before")
        next_slice = F.col("_after")
        spans_prev_slice = prev_slice["_group"] == self._group_key()
        spans_next_slice = next_slice["_group"] == self._group_key()

        new_cols = {}
        for name, value in previous.items():
            at_boundary = spans_prev_slice & (F.col("_place") == F.col("_first_place"))
            new_cols[name] = F.when(at_boundary, prev_slice[name]).otherwise(
                F.lag(value).over(slice_window)
            )
        for name, value in following.items():
            at_boundary = spans_next_slice & (F.col("_place") == F.col("_last_place"))
            new_cols[name] = F.when(at_boundary, next_slice[name]).otherwise(
                F.lead(value).over(slice_window)
            )
        for name, value in latest.items():
            carry_over = F.when(spans_prev_slice, prev_slice[name])
            new_cols[name] = F.coalesce(
                F.last(value, ignorenulls=True).over(slice_window), carry_over
            )
        for name, value in running_sum.items():
            carry_over = F.when(spans_prev_slice, prev_slice[name]).otherwise(0)
            new_cols[name] = F.sum(value).over(slice_window) + carry_over

        # Safe to broadcast: with one row per slice, its size depends only on the number of tasks.
        boundaries = F.broadcast(self._cuts(previous, following, latest, running_sum))
        annotated = self.sliced.join(boundaries, "_slice", "left").withColumns(new_cols)
        return replace(self, sliced=annotated.select(*self.sliced.columns, *new_cols))

    def _group_key(self) -> Column:
        return F.struct(*self.group) if self.group else F.lit(0)

    def _cuts(
        self, previous: Values, following: Values, latest: Values, running_sum: Values
    ) -> DataFrame:
        """Return one row of boundary values per slice.

        `_before` holds the final state of the preceding slices, and `_after` holds the first
        values of the next slice.
        """
        row_id = F.col("_place")
        group_summaries = self.sliced.groupBy(
            "_slice", self._group_key().alias("_group")
        ).agg(
            F.min(row_id).alias("_first_place"),
            F.max(row_id).alias("_last_place"),
            *[F.max_by(value, row_id).alias(name) for name, value in previous.items()],
            *[F.min_by(value, row_id).alias(name) for name, value in following.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), row_id)).alias(name)
                for name, value in latest.items()
            ],
            *[F.sum(value).alias(name) for name, value in running_sum.items()],
        )
        head_values = F.struct("_group", *following)
        tail_values = F.struct("_group", *previous, *latest, *running_sum)
        slice_summaries = group_summaries.groupBy("_slice").agg(
            F.min_by(head_values, "_first_place").alias("head"),
            F.max_by(tail_values, "_last_place").alias("tail"),
            F.min("_first_place").alias("_first_place"),
            F.max("_last_place").alias("_last_place"),
        )
        tail = F.col("tail")
        group_window = Window.partitionBy(tail["_group"]).orderBy("_slice")
        cumulative_tail = F.struct(
            *[tail[name].alias(name) for name in ("_group", *previous)],
            *[
                F.last(tail[name], ignorenulls=True).over(group_window).alias(name)
                for name in latest
            ],
            *[F.sum(tail[name]).over(group_window).alias(name) for name in running_sum],
        )
        global_window = Window.orderBy("_slice")
        return slice_summaries.withColumn("tail", cumulative_tail).select(
            "_slice",
            "_first_place",
            "_last_place",
            F.lag("tail").over(global_window).alias("_before"),
            F.lead("head").over(global_window).alias("_after"),
        )


def head(df: DataFrame, n: int, block_bits: int = 14) -> DataFrame:
    """Return the first `n` rows by `line_no`, which must be unique, with a 1-based `position`.

    A sort with a limit would send `n` rows from every task to a single task. Instead, rows are
    counted per block of line numbers, and only the blocks that overlap the first `n` rows are
    shuffled. A block has at most 2**block_bits rows, and at most `n` block offsets are broadcast.
    """
    blocked = df.withColumn("_block", F.shiftright("line_no", block_bits))
    block_sizes = blocked.groupBy("_block").count().orderBy("_block").limit(n)
    offset = F.sum("count").over(Window.orderBy("_block")) - F.col("count")
    block_offsets = block_sizes.select("_block", offset.alias("_earlier")).where(
        F.col("_earlier") < n
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("_block").orderBy("line_no")
    )
    return (
        blocked.join(F.broadcast(block_offsets), "_block")
        .withColumn("position", F.col("_earlier") + position_in_block)
        .where(F.col("position") <= n)
        .drop("_block", "_earlier")
    )
