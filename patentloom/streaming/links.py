"""Append-only link storage, bucketed so that a micro-batch reads only the partitions it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import semi_join
from patentloom.sources.versioned import VersionedTable

DEFAULT_BUCKETS = 32

# Number of trailing characters ignored when hashing an ID to a bucket. A delivery mostly holds
# consecutive patent numbers, so it touches few buckets.
_NEIGHBOURING_DIGITS = 2


class LinkStore:
    """Stores distinct ID pairs, partitioned by a hash bucket of the `key` column.

    The number of `buckets` is part of the storage layout and must not change across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        linked_column: str,
        buckets: int,
    ):
        self._key = key
        self._columns = [key, linked_column]
        self._buckets = buckets
        schema = f"{key} string, {linked_column} string, bucket int"
        self._table = VersionedTable(spark, folder, schema, partition_by=["bucket"])

    def near(self, df: DataFrame, version: int) -> DataFrame:
        """Return all links, as of `version`, in the buckets that the keys in `df` hash to."""
        bucket_ids = [
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        return (
            self._table.read(version)
            .where(F.col("bucket").isin(bucket_ids))
            .select(self._columns)
        )

    def sharing_key(self, df: DataFrame, version: int) -> DataFrame:
        """Return the links, as of `version`, whose key occurs in `df`. Other buckets are pruned."""
        return semi_join(self.near(df, version), df, self._key)

    def add(self, new_links: DataFrame, version: int) -> None:
        """Append links, which must not be stored yet. Writing the same version again is a no-op."""
        bucketed_links = new_links.select(*self._columns, self._bucket)
        self._table.upsert(bucketed_links.hint("rebalance", "bucket"), version)

    @property
    def _bucket(self) -> Column:
        key_prefix = F.left(self._key, F.length(self._key) - _NEIGHBOURING_DIGITS)
        return F.pmod(F.xxhash64(key_prefix), self._buckets).cast("int").alias("bucket")
