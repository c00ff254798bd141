"""On-disk storage for a tokenised corpus, with random access to individual tokens.

A store is a directory of two Parquet tables, so Spark's writers can commit it on any file system:

    segments/  (segment, n_tokens, doc_ids, doc_sizes, codes): whole documents in ascending id
               order, with their token ids encoded as one `addressable_codes` buffer
    index/     (segment, start, n_tokens): each segment's offset in the global token stream
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm import addressable_codes
from patentloom.llm.addressable_codes import AddressableCodes
from patentloom.llm.batches import (
    Batches,
    to_list_array,
    chunks,
    derive_columns,
    map_batches,
    sizes_to_offsets,
    sanitize_text,
)
from patentloom.llm.tokenizer import TextEncoder
from patentloom.operators.joins import adaptive_broadcast_join, skew_join
from patentloom.operators.ordering import OrderedRows

_SEGMENT_COLUMNS = (
    "n_tokens bigint, doc_ids array<bigint>, doc_sizes array<int>, codes binary"
)
_INDEX_COLUMNS = "segment bigint, start bigint, n_tokens bigint"

# The codes are already compressed, and small row groups let readers skip unneeded segments.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

# `monotonically_increasing_id` stores the partition id above this many low bits.
_TASK_SHIFT = 33
_LOOKUP_BITS = 18
_TEXT_CHUNK_SIZE = 2**22


@dataclass(frozen=True)
class TokenStore:
    """A handle to a complete token store created by `write`."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        output_dir: str,
        tokenizer_path: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        bytes_per_file: int = 2**26,
        segment_tokens: int = 2**18,
    ) -> TokenStore:
        """Tokenise all texts, append `end_id` to each, and write them to a new directory.

        Every row is stored regardless of text length. A null or empty text is stored as `end_id`
        alone. Null ids sort first, and duplicate ids are ordered by text hash. Other columns are
        ignored, and empty input produces an empty store.

        Args:
            tokenizer_path: Path to a `tokenizers` JSON file. Only needed on the driver.
            bytes_per_file: Approximate bytes of input text per output file, and so per task.
            segment_tokens: Approximate number of tokens per segment.
        """
        spark = documents.sparkSession
        tokenizer_json = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        texts = documents.select(
            named(text_column).alias("text"),
            named(id_column).cast("bigint").alias("doc_id"),
        )
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_partitions = max(
            total_bytes // bytes_per_file, spark.sparkContext.defaultParallelism
        )
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_texts = (
            texts.repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(sanitize_text("text").alias("text"), "doc_id")
        )
        writer = _make_segment_writer(tokenizer_json, end_id, segment_tokens)
        encoded = map_batches(sorted_texts, writer, _SEGMENT_COLUMNS)
        segments = encoded.select(F.monotonically_increasing_id().alias("segment"), "*")
        segments.write.options(**_SEGMENT_OPTIONS).parquet(f"{output_dir}/segments")

        store = cls(spark, output_dir)
        segment = F.col("segment")
        n_tokens = F.col("n_tokens")
        segment_sizes = store.segments.select(segment, n_tokens)
        ordered = OrderedRows.presliced(
            segment_sizes, F.shiftright(segment, _TASK_SHIFT), segment
        )
        end_offsets = ordered.annotate(running_sum={"end": n_tokens}).rows
        index = end_offsets.select(
            segment, (F.col("end") - n_tokens).alias("start"), n_tokens
        )
        index.write.parquet(f"{output_dir}/index")
        return store

    @property
    def segments(self) -> DataFrame:
        """The table of segments."""
        reader = self.spark.read.schema(f"segment bigint, {_SEGMENT_COLUMNS}")
        return reader.parquet(f"{self.folder}/segments")

    @property
    def index(self) -> DataFrame:
        """The table of segment offsets and lengths."""
        return self.spark.read.schema(_INDEX_COLUMNS).parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) per document, with ids as little-endian uint32."""
        joined = adaptive_broadcast_join(
            self.segments, self.index.select("segment", "start"), "segment"
        )
        return map_batches(
            joined.select("codes", "start", "doc_ids", "doc_sizes"),
            _read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return (position, token_id) for each distinct `position` within the token stream."""
        position = F.col("position")
        start = F.col("start")
        last = start + F.col("n_tokens") - 1
        buckets = F.sequence(
            F.shiftright(start, _LOOKUP_BITS), F.shiftright(last, _LOOKUP_BITS)
        )
        bucketed_index = self.index.withColumn("stretch", F.explode(buckets))
        lookups = positions.select(position.cast("bigint")).distinct()
        lookups = lookups.withColumn("stretch", F.shiftright(position, _LOOKUP_BITS))
        requests = (
            skew_join(lookups, bucketed_index, "stretch")
            .where(position.between(start, last))
            .groupBy("segment", start)
            .agg(F.collect_list(position - start).alias("places"))
        )
        matched_segments = adaptive_broadcast_join(
            self.segments, requests.select("segment"), "segment", "left_semi"
        )
        decoded = derive_columns(
            matched_segments.join(requests, "segment"),
            ["codes", "places"],
            "tokens array<bigint>",
            _read_tokens,
            keep=["start", "places"],
        )
        exploded = decoded.select(start, F.inline(F.arrays_zip("places", "tokens")))
        return exploded.select(start + F.col("places"), "tokens").toDF(
            "position", "token_id"
        )


def _make_segment_writer(
    tokenizer_json: Broadcast, end_id: int, segment_tokens: int
) -> Callable[[Batches], Batches]:
    encode = addressable_codes.encode

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for texts, doc_ids in (
            chunk.columns for chunk in chunks(batches, _TEXT_CHUNK_SIZE)
        ):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(texts)
            ids_with_eos = to_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"ids": ids_with_eos, "doc_id": doc_ids})

    def encode_segments(batches: Batches) -> Batches:
        for segment in chunks(tokenize_batches(batches), segment_tokens):
            ids = segment["ids"].flatten().to_numpy()
            list_offsets = np.array([0, len(segment)])
            yield pa.record_batch(
                {
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(segment["doc_id"], list_offsets),
                    "doc_sizes": to_list_array(
                        segment["ids"].value_lengths(), list_offsets
                    ),
                    "codes": [encode(ids)],
                }
            )

    return encode_segments


def _read_documents(batches: Batches) -> Batches:
    for batch in batches:
        for codes, start, doc_ids, doc_sizes in zip(*batch.columns):
            ids = AddressableCodes(codes.as_py()).values().astype("<u4", copy=False)
            offsets = sizes_to_offsets(doc_sizes.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        token_ids.tobytes()
                        for token_ids in np.split(ids, offsets[1:-1])
                    ],
                }
            )


def _read_tokens(codes: pa.Array, places: pa.Array) -> list[list[list[int]]]:
    requests = zip(codes.to_pylist(), places.to_pylist())
    return [
        [
            AddressableCodes(encoded).take(offsets).tolist()
            for encoded, offsets in requests
        ]
    ]
