"""A merge-on-read Parquet table whose upsert cost scales with the change, not the table size."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.dedup import keep_last_per_key
from patentloom.sources import folders
from patentloom.sources.published import write_parquet

_SNAPSHOTS = "snapshots"
_CHANGES = "changes"

NO_VERSION = -1


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored as full `snapshots` and `changes` that upsert rows by key.

    Without a key, changes are append-only.

    A version is visible only after Spark commits its directory, so an interrupted write leaves the
    previous version current. Rewriting a committed version is a no-op, which makes micro-batch
    replays idempotent when the batch ID is the version. Concurrent writers are not supported.

    Changes are compacted into a new snapshot after `snapshot_after` upserts, and then each time
    the number of versions doubles, so full rewrites become less frequent as the table grows.
    Nothing is deleted here; a retention policy can remove versions older than the latest snapshot.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    snapshot_after: int = 16
    partition_by: Sequence[str] = ()

    def latest_version(self) -> int:
        """Return the latest committed version, or `NO_VERSION` if there is none."""
        return max(self._newest(_SNAPSHOTS), self._newest(_CHANGES))

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by writing `df` as a full snapshot."""
        self._commit(df, _SNAPSHOTS, version)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, replacing stored rows with matching keys. `df` must have one row per key."""
        self._commit(df, _CHANGES, version)
        snapshot_version = self._newest(_SNAPSHOTS)
        if version - snapshot_version >= max(self.snapshot_after, snapshot_version):
            self._commit(self.read(version), _SNAPSHOTS, version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). It is empty before the first commit."""
        if version is None:
            version = self.latest_version()
        snapshot_version = self._newest(_SNAPSHOTS, version)
        if snapshot_version == NO_VERSION:
            return self.changed(NO_VERSION, version)
        snapshot = self._open(_SNAPSHOTS, [snapshot_version]).drop("version")
        if snapshot_version == version:
            return snapshot
        changed = self.changed(snapshot_version, version)
        unchanged = (
            snapshot.join(changed, list(self.key), "left_anti")
            if self.key
            else snapshot
        )
        return changed.unionByName(unchanged)

    def matching(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose keys appear in `keys_df`.

        If `keys_df` is small and materialized, the lookup needs only a scan.
        """
        return self.read(version).join(keys_df, list(self.key), "left_semi")

    def changed(self, after: int, through: int) -> DataFrame:
        """Return the latest row for each key upserted in the version range (`after`, `through`]."""
        versions = list(self._committed(_CHANGES, after, through))
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        changelog = self._open(_CHANGES, versions)
        if self.key and len(versions) > 1:
            changelog = keep_last_per_key(changelog, self.key, "version").select(
                changelog.columns
            )
        return changelog.drop("version")

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}/version={version}"

    def _committed(self, kind: str, after: int, through: float) -> Iterator[int]:
        """Yield the committed versions in the range (`after`, `through`], in descending order."""
        suffixes = folders.list_entry_suffixes(
            self.spark, f"{self.folder}/{kind}", "version="
        )
        for version in sorted(map(int, suffixes), reverse=True):
            in_range = after < version <= through
            if in_range and folders.is_committed(self.spark, self._path(kind, version)):
                yield version

    def _newest(self, kind: str, through: float = inf) -> int:
        return next(self._committed(kind, NO_VERSION, through), NO_VERSION)

    def _open(self, kind: str, versions: list[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        paths = [self._path(kind, version) for version in versions]
        return reader.option("basePath", f"{self.folder}/{kind}").parquet(*paths)

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        if not folders.is_committed(self.spark, self._path(kind, version)):
            write_parquet(df, self._path(kind, version), self.partition_by)
