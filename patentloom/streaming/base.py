"""Shared file sources and a restartable base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from patentloom.sources.inputs import RAW_SCHEMAS
from patentloom.sources.versioned import VersionedTable
from patentloom.streaming.links import DEFAULT_BUCKETS, LinkStore

# Capping the micro-batch size also bounds the rows that a single key can send to one task.
FILES_PER_BATCH = 1000

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_start_lock = Lock()


def create_landing_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests each new file once, regardless of its timestamp."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_record_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a raw table from the Parquet files that land in `folder`."""
    return (
        create_landing_reader(spark, files_per_batch)
        .schema(RAW_SCHEMAS[table])
        .parquet(folder)
    )


def store_state(table: VersionedTable, touched: DataFrame, batch_id: int) -> None:
    """Upsert the rows of a streaming aggregation that were updated in this micro-batch."""
    if table.latest_version() >= batch_id:
        # A replayed batch is already stored, but must still run for Spark's state store to advance.
        touched.write.format("noop").mode("overwrite").save()
    table.upsert(touched, batch_id)


class LiveTable(ABC):
    """Base class for a stream-maintained table, stored in the same folder as its checkpoint.

    With a trigger `interval` such as '5 minutes', the query keeps running. Without one, it
    processes the available data and stops. Restarting on the same folder resumes in either case.

    `state_partitions` cannot change after the first start. It defaults to the session's shuffle
    partitions, but each partition costs a commit per batch, so fewer are often faster. For tables
    that store links, `link_buckets` is fixed too; more buckets mean less data read per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
        link_buckets: int = DEFAULT_BUCKETS,
    ):
        self._spark = spark
        self._folder = folder
        self._state_partitions = state_partitions
        self._link_buckets = link_buckets
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{name}", schema, key)

    def _links(self, key: str, linked_column: str) -> LinkStore:
        folder = f"{self._folder}/{linked_column}_by_{key}"
        return LinkStore(self._spark, folder, key, linked_column, self._link_buckets)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        writer.option("checkpointLocation", f"{self._folder}/checkpoint").trigger(
            **self._trigger
        )
        # A query copies the session config at start; there is no way to set this per query.
        with _start_lock:
            session_partitions = self._spark.conf.get(SHUFFLE_PARTITIONS_KEY)
            self._spark.conf.set(
                SHUFFLE_PARTITIONS_KEY, self._state_partitions or session_partitions
            )
            try:
                return writer.start()
            finally:
                self._spark.conf.set(SHUFFLE_PARTITIONS_KEY, session_partitions)

    def _for_each_batch(
        self,
        stream: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        return self._launch(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
