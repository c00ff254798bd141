"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from patentloom.functions.fields import named
from patentloom.llm.batches import (
    to_list_array,
    derive_columns,
    sizes_to_offsets,
    lazy_per_task,
    columns_except,
    sanitize_text,
)

# Pre-tokenises contractions, words, numbers, symbols and whitespace. Merges never cross a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No match of the split pattern spans or looks behind the start of a whitespace run.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\n\r]")


class BytePairCodec:
    """Encodes a text column to token ids and decodes token ids back to bytes.

    Both operations map rows one-to-one without a shuffle, so duplicates are preserved and empty
    input gives empty output. Other columns pass through unless an output column has the same name.

    Args:
        rank_file: File with one base64 token and its rank per line. Only needed on the driver.
        slice_chars: Longer texts are split at safe boundaries into slices of about this length.
            This bounds tiktoken's memory usage without changing the token ids.
    """

    def __init__(self, spark: SparkSession, rank_file: str, slice_chars: int = 2**15):
        entries = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._slice_chars = slice_chars

    def encode(
        self, df: DataFrame, text_column: str = "text", verify: bool = False
    ) -> DataFrame:
        """Replace the text column with `token_ids`; `verify` adds a `lossless` round-trip check.

        Null or empty text produces no ids. Special token strings are encoded as ordinary text.
        """
        ranks = self._ranks
        slice_chars = self._slice_chars
        method = _Coder.encode_verified if verify else _Coder.encode
        encode_batch = lazy_per_task(
            lambda: partial(method, _Coder(ranks.value, slice_chars))
        )
        output_schema = (
            "token_ids array<int>, lossless boolean"
            if verify
            else "token_ids array<int>"
        )
        passthrough = columns_except(df, text_column)
        return derive_columns(
            df, [sanitize_text(text_column)], output_schema, encode_batch, passthrough
        )

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode token ids to a binary `decoded` column. Truncated sequences may end mid-character.

        The result is null if the list is null, or contains a null or an out-of-vocabulary id.
        """
        ranks = self._ranks
        slice_chars = self._slice_chars
        decode_batch = lazy_per_task(lambda: _Coder(ranks.value, slice_chars).decode)
        return derive_columns(
            df, [named(ids_column)], "decoded binary", decode_batch, df.columns
        )


class _Coder:
    def __init__(self, ranks: dict[bytes, int], slice_chars: int):
        self._ranks = ranks
        self._slice_chars = slice_chars
        self._encoding = self._with_pattern(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        ids = [
            np.concatenate(list(self._encoded_slices(text)))
            for text in texts.to_pylist()
        ]
        return [
            to_list_array(
                np.concatenate(ids).view(np.int32),
                sizes_to_offsets(list(map(len, ids))),
            )
        ]

    def encode_verified(self, texts: pa.Array) -> list[pa.Array]:
        (ids,) = self.encode(texts)
        (decoded,) = self.decode(ids)
        return [ids, pc.equal(pa.array(decoded, pa.binary()), texts.cast(pa.binary()))]

    def decode(self, id_lists: pa.Array) -> list[list[bytes | None]]:
        return [[self._decoded(ids.values) for ids in id_lists]]

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encoded_slices(self, text: str) -> Iterator[np.ndarray]:
        for text_slice in split_at_safe_boundaries(text, self._slice_chars):
            if len(text_slice) <= 2 * self._slice_chars:
                yield self._encoding.encode_to_numpy(text_slice, disallowed_special=())
                continue
            # tiktoken's regex engine overflows on very long runs, so pre-tokenise them here.
            self._unsplit = self._unsplit or self._with_pattern(r"[\s\S]+")
            matches = (match[0] for match in regex.finditer(SPLIT_PATTERN, text_slice))
            ids = (
                token
                for match in matches
                for token in self._unsplit.encode_ordinary(match)
            )
            yield np.fromiter(ids, np.uint32)

    def _decoded(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._encoding.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None


def split_at_safe_boundaries(text: str, slice_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `slice_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + slice_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
