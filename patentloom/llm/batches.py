"""Apply vectorised functions to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patentloom.functions.fields import named
from patentloom.sources.scratch import materialize_measured

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[..., Sequence]

# Fixed per-row overhead, so that chunks of empty strings are also bounded.
_ROW_BYTES = 32

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with "" and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(column).cast("string")), F.lit(""))


def columns_except(df: DataFrame, column: str) -> list[str]:
    """Return all column names except `column`."""
    return [name for name in df.columns if name != column]


def chunks(batches: Iterable[pa.RecordBatch], chunk_size: int = 2**19) -> Batches:
    """Split batches into slices with about `chunk_size` bytes or list items in the first column.

    Rows are never split, so task memory scales with `chunk_size` plus the longest text.
    """
    for batch in filter(len, batches):
        first_column = batch.column(0)
        length_func = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(first_column).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        split_points = np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` in batches of a few megabytes, unless the session already sets a limit.

    Spark's default allows batches of up to 64 MB, and each task holds several copies off-heap.
    The limit can only be set for the whole session, but does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def derive_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    output_schema: str,
    func: BatchFunction,
    keep: Sequence[str] = (),
    chunk_size: int = 2**19,
) -> DataFrame:
    """Return the passthrough columns in `keep`, followed by new columns computed from `inputs`.

    Args:
        output_schema: DDL for the new columns. Each replaces a passthrough column of the same name.
        func: Takes one Arrow array per input and returns one array or list per output.
        chunk_size: Approximate number of bytes of the first input passed to each `func` call.
    """
    input_df, derivation = Derivation.of(df, inputs, output_schema, keep)

    def process_partition(batches: Batches) -> Batches:
        return (derivation.apply(chunk, func) for chunk in chunks(batches, chunk_size))

    return map_batches(input_df, process_partition, derivation.schema)


@dataclass(frozen=True)
class Derivation:
    """Maps a batch's first `given` columns to new columns of `types`, as in `derive_columns`."""

    schema: StructType
    given: int
    types: list[pa.DataType]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: Sequence[Column | str],
        output_schema: str,
        keep: Sequence[str],
    ) -> tuple[DataFrame, "Derivation"]:
        """Return the required columns, renamed by position, and the derivation to apply to them."""
        output_fields = StructType.fromDDL(output_schema)
        passthrough = [
            named(name) for name in keep if name.lower() not in output_fields.names
        ]
        schema = StructType([*df.select(*passthrough).schema, *output_fields])
        arrow_types = [to_arrow_type(field.dataType) for field in output_fields]
        aliases = [f"_{index}" for index in range(len(inputs) + len(passthrough))]
        return df.select(*inputs, *passthrough).toDF(*aliases), cls(
            schema, len(inputs), arrow_types
        )

    def apply(self, chunk: pa.RecordBatch, func: BatchFunction) -> pa.RecordBatch:
        """Return the chunk's passthrough columns, followed by the columns computed by `func`."""
        output_arrays = map(pa.array, func(*chunk.columns[: self.given]), self.types)
        return pa.record_batch(
            [*chunk.columns[self.given :], *output_arrays], self.schema.names
        )


def assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a `block` id to each row and return the DataFrame with the number of blocks.

    Each block holds about `block_bytes` bytes of the first column. Hashing a materialised row id
    instead of the content avoids skew from duplicates and is deterministic across task retries.
    """
    indexed_df = df.withColumn("block", F.monotonically_increasing_id())
    row_bytes = F.octet_length(named(df.columns[0])).cast("bigint") + _ROW_BYTES
    materialized_df, total_bytes = materialize_measured(indexed_df, F.sum(row_bytes))
    num_blocks = int(total_bytes) // block_bytes + 1
    return (
        materialized_df.withColumn("block", F.pmod(F.xxhash64("block"), num_blocks)),
        num_blocks,
    )


def lazy_per_task(factory: Callable[[], BatchFunction]) -> BatchFunction:
    """Lazily initialise a batch function that is expensive to build or cannot be pickled."""
    cache: list[BatchFunction] = []

    def wrapper(*columns: pa.Array) -> Sequence:
        if not cache:
            cache.append(factory())
        return cache[0](*columns)

    return wrapper


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(hashes: np.ndarray) -> pa.ListArray:
    """Convert the rows of a 64-bit integer matrix to an `array<bigint>` column."""
    num_rows, width = hashes.shape
    return to_list_array(hashes.ravel().view(np.int64), np.arange(num_rows + 1) * width)
