"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are tokenised by `templates`, split into sliding windows and joined on the
window hash. Matches with the same relative offset form a passage. A passage counts only if its
slots map consistently: for example, every "Tom" in the item must map to one name in the document.

A size-capped Bloom filter of benchmark windows drops nearly all non-matching corpus windows before
the shuffle. The join removes false positives, so a saturated filter affects runtime, not results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm.batches import (
    Batches,
    chunks,
    map_batches,
    matrix_to_list_array,
    sizes_to_offsets,
    columns_except,
    sanitize_text,
)
from patentloom.llm.bloom import contains, compute_bit_positions
from patentloom.llm.templates import (
    NAME,
    NUMBER,
    TYPE_BITS,
    UNIT,
    Tokens,
    iter_tokenizations,
)
from patentloom.operators.frames import make_temp_column_name
from patentloom.operators.joins import adaptive_broadcast_join, skew_join
from patentloom.sources.scratch import materialize_counted

_WINDOW_COLUMNS = (
    "owner bigint, key bigint, width int, reading int, place int, "
    "first_word int, last_word int, n_words int, values array<bigint>"
)
_MATCH_COLUMNS = ("n_items", "item_id", "matched_words", "coverage", "changed_slots")
_MAX_FILTER_WORDS = 2**23
_TEXT_CHUNK_SIZE = 2**18


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated by a benchmark item.

    Attributes:
        window: Number of tokens per window. A shorter item forms a single window.
        min_literals: Minimum number of literal (non-slot) words in a passage, counted across all
            of its windows. An item with fewer literals in total is indistinguishable from
            ordinary text and never matches.
        min_words: Flag a document that matches at least this many of an item's words.
        min_share: Also flag a document that matches at least this fraction of an item's words.
        min_quantity_consistency: Minimum slot consistency for numbers and units. Names must map
            one-to-one, but this is looser because two quantities in an item may be equal by chance.
    """

    window: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_share: float = 0.7
    min_quantity_consistency: float = 0.6


DEFAULT_OVERLAP = OverlapConfig()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with a `contaminated` flag and a count of matched items (`n_items`).

    `benchmark` must have an integer `item_id` and a `text` column. The outputs `item_id`,
    `matched_words`, `coverage` and `changed_slots` describe the item with the most matched words,
    with ties broken by lowest id, and are null for clean rows. A changed slot indicates a
    re-parameterised copy.

    Null and empty texts never match, and long texts are not truncated. Duplicate documents each
    get an output row. Items with the same id, or with a null id, count as one item. If the
    benchmark is empty, every row is clean. Other columns pass through unless their names collide
    with an output column.
    """
    join_key = make_temp_column_name(documents, "key")
    output_columns = ("contaminated", *_MATCH_COLUMNS)
    passthrough = [
        name
        for name in columns_except(documents, text_column)
        if name.lower() not in output_columns
    ]
    keyed = documents.select(
        *map(named, passthrough), _text_key(text_column).alias(join_key)
    )
    matches = _find_benchmark_matches(
        documents, benchmark, config, text_column
    ).withColumnRenamed("owner", join_key)
    return adaptive_broadcast_join(keyed, matches, join_key, "left").select(
        *map(named, passthrough),
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *_MATCH_COLUMNS[1:],
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, keeping all columns."""
    join_key = make_temp_column_name(documents, "key")
    contaminated = (
        _find_benchmark_matches(documents, benchmark, config, text_column)
        .select("owner")
        .toDF(join_key)
    )
    keyed = documents.withColumn(join_key, _text_key(text_column))
    return adaptive_broadcast_join(keyed, contaminated, join_key, "left_anti").drop(
        join_key
    )


def _text_key(text_column: str) -> Column:
    """Hash the text into a join key. Matches depend only on the text, so duplicates share them."""
    return F.xxhash64(named(text_column))


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig, text_column: str
) -> DataFrame:
    """Return one (owner, *_MATCH_COLUMNS) row per contaminated text, where `owner` is its hash."""
    item_ids = benchmark.select(
        _text_key("text"), F.col("item_id").cast("bigint")
    ).distinct()
    item_texts = benchmark.select("text").distinct()
    item_windows, count = materialize_counted(_windows(item_texts, "text", config))
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    doc_windows = _windows(
        documents,
        text_column,
        config,
        widths,
        _broadcast_bloom_filter(item_windows, count),
    )
    candidates = doc_windows.select(
        "owner", "key", F.col("place").alias("at"), F.col("values").alias("found")
    )
    matches = skew_join(
        candidates.distinct(), item_windows.withColumnRenamed("owner", "item"), "key"
    )

    slot_pairs = F.filter(
        F.arrays_zip("values", "found"), lambda slot: slot["values"] != 0
    )
    offset = F.col("at") - F.col("place")
    literals = F.transform(
        "values", lambda value, i: F.when(value == 0, F.col("place") + i)
    )
    passages = matches.groupBy("owner", "item", "n_words", "reading", offset).agg(
        _collect_distinct_items(F.sequence("first_word", "last_word")).alias("words"),
        _collect_distinct_items(slot_pairs).alias("slots"),
        _collect_distinct_items(F.array_compact(literals)).alias("literals"),
    )
    has_min_literals = F.size("literals") >= config.min_literals
    is_consistent = (_slot_consistency(NAME) == 1) & (
        _slot_consistency(NUMBER, UNIT) >= config.min_quantity_consistency
    )
    changed_slots = F.filter("slots", lambda slot: slot["values"] != slot["found"])[
        "values"
    ]
    matched_words = F.col("matched_words")
    coverage = F.col("coverage")
    item_matches = (
        passages.where(has_min_literals & is_consistent)
        .groupBy("owner", "item", "n_words")
        .agg(
            F.size(_collect_distinct_items(F.col("words"))).alias("matched_words"),
            F.size(_collect_distinct_items(changed_slots)).alias("changed_slots"),
        )
        .withColumn("coverage", matched_words / F.col("n_words"))
        .where((matched_words >= config.min_words) | (coverage >= config.min_share))
    )
    return (
        skew_join(item_matches, item_ids.toDF("item", "item_id"), "item")
        .groupBy("owner", "item_id")
        .agg(F.min(F.struct(-matched_words, *_MATCH_COLUMNS[1:])).alias("best"))
        .groupBy("owner")
        .agg(F.count("*").alias("n_items"), F.min("best").alias("best"))
        .select("owner", "n_items", *[f"best.{name}" for name in _MATCH_COLUMNS[1:]])
    )


def _collect_distinct_items(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Size here is bounded by one benchmark item."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _slot_consistency(*types: int) -> Column:
    """Return 1 if a passage's slots of the given types map one-to-one, and less for each conflict."""
    slots = F.filter(
        "slots", lambda slot: slot["values"].bitwiseAND(TYPE_BITS).isin(*types)
    )
    distinct_counts = [
        F.size(F.array_distinct(slots[field])) for field in ("values", "found")
    ]
    return F.coalesce(F.try_divide(F.least(*distinct_counts), F.size(slots)), F.lit(1))


def _broadcast_bloom_filter(windows: DataFrame, count: int) -> Broadcast:
    size = min(4 * count + 1, _MAX_FILTER_WORDS)

    def compute_masks(batches: Batches) -> Batches:
        for batch in batches:
            words, masks = compute_bit_positions(
                batch["key"].to_numpy().view(np.uint64), size
            )
            yield pa.record_batch({"word": words, "mask": masks.view(np.int64)})

    word_masks = windows.select("key").mapInArrow(
        compute_masks, "word bigint, mask bigint"
    )
    words, masks = word_masks.groupBy("word").agg(F.bit_or("mask")).toArrow().columns
    bits = np.zeros(size, np.uint64)
    bits[words.to_numpy()] = masks.to_numpy().view(np.uint64)
    return windows.sparkSession.sparkContext.broadcast(bits)


def _windows(
    rows: DataFrame,
    text_column: str,
    config: OverlapConfig,
    widths: Sequence[int] | None = None,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Split texts into hashed sliding windows of tokens.

    With `bloom_filter`, return the document windows that pass it. Without it, return all windows
    of the benchmark items that have at least `config.min_literals` literals.
    """
    if widths is None:
        widths = range(config.min_literals, config.window + 1)

    def find_window_starts(tokens: Tokens, width: int, keys: np.ndarray) -> np.ndarray:
        in_bounds = tokens.keys.remaining >= width
        if bloom_filter:
            return np.flatnonzero(in_bounds & contains(bloom_filter.value, keys))
        is_item_width = (
            np.minimum(tokens.keys.sizes, config.window)[tokens.keys.owners] == width
        )
        n_literals = np.diff(sizes_to_offsets(tokens.values == 0)[tokens.keys.offsets])[
            tokens.keys.owners
        ]
        return np.flatnonzero(
            in_bounds & is_item_width & (n_literals >= config.min_literals)
        )

    def extract_windows(batches: Batches) -> Batches:
        for texts, text_keys in (
            chunk.columns for chunk in chunks(batches, _TEXT_CHUNK_SIZE)
        ):
            for reading, tokens in enumerate(iter_tokenizations(texts)):
                for width in widths:
                    keys = tokens.keys.windows(width).hashes
                    starts = find_window_starts(tokens, width, keys)
                    if len(starts):
                        yield _build_window_batch(
                            tokens, text_keys, reading, width, starts, keys[starts]
                        )

    keyed = rows.select(sanitize_text(text_column), _text_key(text_column)).toDF(
        "text", "owner"
    )
    return map_batches(keyed, extract_windows, _WINDOW_COLUMNS)


def _build_window_batch(
    tokens: Tokens,
    text_keys: pa.Array,
    reading: int,
    width: int,
    starts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    offsets = tokens.keys.offsets
    bounds = tokens.bounds
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    word_offsets = bounds[offsets[text_indices]]
    int_columns = {
        "width": np.full(len(starts), width),
        "reading": np.full(len(starts), reading),
        "place": starts - offsets[text_indices],
        "first_word": bounds[starts] - word_offsets,
        "last_word": bounds[starts + width] - 1 - word_offsets,
        "n_words": bounds[offsets[text_indices + 1]] - word_offsets,
    }
    return pa.record_batch(
        {
            "owner": text_keys.take(text_indices),
            "key": keys.view(np.int64),
            **{name: values.astype(np.int32) for name, values in int_columns.items()},
            "values": matrix_to_list_array(
                tokens.values[starts[:, None] + np.arange(width)]
            ),
        }
    )
