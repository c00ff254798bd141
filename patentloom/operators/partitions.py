"""Cache DataFrames partitioned by a join key, so repeated joins shuffle only the other side."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 800_000


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count for at most `max_per_task` per task, rounded up to full task waves."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return parallelism * max(math.ceil(total_size / max_per_task / parallelism), 1)


class Partitioner:
    """Co-partition DataFrames for joins, using one partition count sized for `rows` rows.

    A DataFrame cached with `keep` can be joined and grouped on its key without another shuffle. All
    rows with the same key are processed by one task. Remaining caches are unpersisted when the
    context manager exits.
    """

    def __init__(self, spark: SparkSession, rows: int):
        self._count = compute_task_count(spark, rows, ROWS_PER_TASK)
        self._kept: list[DataFrame] = []

    def __enter__(self) -> Partitioner:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*reversed(self._kept))

    def by(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by `keys`. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self._count, *keys)

    def keep(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by `key` and cache the result in executor memory or on disk."""
        cached_df = self.by(rows, key).sortWithinPartitions(key).persist()
        self._kept.append(cached_df)
        # The planner can rely on a cache's partitioning only after it is materialized.
        cached_df.count()
        return cached_df

    def drop(self, *cached_dfs: DataFrame) -> None:
        """Unpersist DataFrames returned by `keep`."""
        for df in cached_dfs:
            self._kept.remove(df)
            df.unpersist()

    def join(
        self, left: DataFrame, right: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join `right` to `left`, which is already partitioned by `key` and is not shuffled."""
        return left.join(self.by(right, key).hint("shuffle_hash"), key, how)

    def having(self, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Semi-join `left`, which is already partitioned by `key`, with the keys in `right`."""
        return self.join(left, right.select(key), key, "left_semi")
