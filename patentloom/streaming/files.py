"""Exactly-once ingestion of TSV files with arbitrary schemas from a landing folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patentloom.sources.deliveries import (
    HEADER,
    LOADABLE,
    select_lines_with_position,
    parse_lines,
)
from patentloom.sources.scratch import scratch_scope
from patentloom.sources.versioned import VersionedTable
from patentloom.streaming.base import FILES_PER_BATCH, LiveTable, create_landing_reader


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from the text files in `folder`. Files must arrive by atomic rename."""
    lines = (
        create_landing_reader(spark, files_per_batch)
        .option("lineSep", "\n")
        .text(folder)
    )
    return lines.select("value", F.col("_metadata").alias("origin"))


class LiveDeliveries(LiveTable):
    """Stores the loadable lines of all ingested files, plus a ledger with one row per file."""

    @cached_property
    def _lines(self) -> VersionedTable:
        schema = "file_name string, line_no bigint, header array<string>, fields array<string>"
        return self._table("lines", schema)

    @cached_property
    def _ledger(self) -> VersionedTable:
        schema = "file_name string, loaded_lines bigint, skipped_lines bigint"
        return self._table("ledger", schema)

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream returned by `read_line_stream`."""
        return self._for_each_batch(lines, "append", self._absorb)

    def read(self) -> DataFrame:
        """Return the ledger: the number of loaded and skipped data lines per file."""
        return self._ledger.read()

    def lines(self) -> DataFrame:
        """Return the loaded lines of files in the ledger. `line_no` orders lines within a file."""
        return self._lines.read(self._ledger.latest_version())

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        numbered_lines = select_lines_with_position(
            batch, F.col("value"), F.col("origin")
        )
        is_loadable = F.col("status") == LOADABLE
        with scratch_scope(self._spark):
            parsed = parse_lines(numbered_lines).drop("line_text")
            ledger_entries = parsed.groupBy("file_name").agg(
                F.count_if(is_loadable).alias("loaded_lines"),
                F.count_if(~is_loadable & (F.col("status") != HEADER)).alias(
                    "skipped_lines"
                ),
            )
            self._lines.upsert(parsed.where(is_loadable).drop("status"), batch_id)
            self._ledger.upsert(ledger_entries, batch_id)
