"""The patent model, persisted as four Parquet tables in one folder."""

from __future__ import annotations

import uuid
from copy import copy
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from patentloom.concurrency import run_concurrently
from patentloom.model.base import TABLE_SCHEMAS, PatentModel
from patentloom.sources import folders
from patentloom.sources.published import write_parquet

# Empty marker files in each table's folder. The write marker, suffixed with the load ID, means the
# table is fully written. The load marker, suffixed with a unique token, is added once all four are.
_WRITE_MARKER_PREFIX = "_WRITTEN_"
_LOAD_MARKER_PREFIX = "_LOADED_"


class IncompleteLoadError(RuntimeError):
    """Raised when any of the four tables is missing, incomplete or from a different load."""


class StoredModel(PatentModel):
    """A model backed by one plain Parquet subfolder per table, named after the table."""

    is_stored = True

    def __init__(self, spark: SparkSession, folder: str):
        """Open the tables, rejecting any mix of old and new data left by an interrupted load."""
        paths = {name: f"{folder}/{name}" for name in TABLE_SCHEMAS}
        load_tokens = {
            tuple(folders.list_entry_suffixes(spark, path, _LOAD_MARKER_PREFIX))
            for path in paths.values()
        }
        if len(load_tokens) > 1 or () in load_tokens:
            raise IncompleteLoadError(
                f"{folder} holds no finished load; run the load again."
            )
        self.load_id = load_tokens.pop()[0]
        self._tables = {
            name: spark.read.schema(schema).parquet(paths[name])
            for name, schema in TABLE_SCHEMAS.items()
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        source: PatentModel,
        load_id: str | None = None,
    ) -> StoredModel:
        """Create or overwrite the four tables from `source` and open them.

        All four plans are built first, so a missing input fails the load before anything is
        overwritten. An interrupted load can be rerun without cleanup. Reusing its `load_id`
        resumes it, skipping the tables that were already fully written. A completed load cannot
        be resumed: the next load overwrites every table, even if it uses the same ID.
        """
        write_marker = _WRITE_MARKER_PREFIX + quote(
            load_id or uuid.uuid4().hex, safe=""
        )

        def write_table(name: str, df: DataFrame) -> None:
            path = f"{folder}/{name}"
            is_written = folders.exists(spark, f"{path}/{write_marker}")
            if not is_written or folders.list_entry_suffixes(
                spark, path, _LOAD_MARKER_PREFIX
            ):
                write_parquet(df, path)
                folders.touch(spark, f"{path}/{write_marker}")

        run_concurrently(
            spark, [partial(write_table, *table) for table in source.tables().items()]
        )
        load_marker = _LOAD_MARKER_PREFIX + uuid.uuid4().hex
        for name in TABLE_SCHEMAS:
            folders.touch(spark, f"{folder}/{name}/{load_marker}")
        return cls(spark, folder)

    def with_patents(self, patents: DataFrame) -> StoredModel:
        """Return a copy of this model with the patents table replaced. Nothing is written."""
        updated = copy(self)
        updated._tables = self._tables | {
            "patents": patents.select(self.patents.columns)
        }
        return updated

    @property
    def patents(self) -> DataFrame:
        return self._tables["patents"]

    @property
    def inventors(self) -> DataFrame:
        return self._tables["inventors"]

    @property
    def companies(self) -> DataFrame:
        return self._tables["companies"]

    @property
    def patent_relationships(self) -> DataFrame:
        return self._tables["patent_relationships"]
