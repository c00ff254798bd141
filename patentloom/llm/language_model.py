"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram with count c is inserted into the filter at levels 1 to 1 + floor(log2 c). Its count is
recovered by probing successive levels until the first miss. No n-gram is pruned: the filter is
sized by the number of entries and hash-partitioned into shards small enough for one task to build.

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended. The end
token also serves as the context of a text's first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.batches import (
    Batches,
    Derivation,
    chunks,
    derive_columns,
    assign_blocks,
    map_batches,
    sizes_to_offsets,
    columns_except,
    sanitize_text,
)
from patentloom.llm.bloom import batch_contains, insert
from patentloom.llm.words import (
    GOLDEN_RATIO_64,
    Characters,
    HashSequences,
    Words,
    find,
    mix,
    mark_run_starts,
)
from patentloom.sources.scratch import materialize, scratch_scope

_SCORE_COLUMNS = "n_tokens bigint, n_known bigint, base_score double, score double"
_SHARD_COLUMNS = "shard bigint, bits binary, words binary, counts binary, tokens bigint"

# The Bloom filter, words and counts of a shard with no n-grams.
_EMPTY_SHARD = bytes(8), b"", b""

_END_TOKEN = np.uint64(0x5EED5EED5EED5EED)
_TEXT_CHUNK_SIZE = 2**19
# Number of chunks whose n-gram counts a task pre-aggregates before emitting them to their shards.
_CHUNKS_PER_FLUSH = 32
_KEY_BATCH_SIZE = 2**16
# In shuffle-based scoring, each shard replica serves about this many blocks' worth of n-grams.
_BLOCKS_PER_COPY = 2

# Grid search candidates for `Smoothing.trust` and `Smoothing.hesitation`.
_SMOOTHING_GRID = tuple(product((0.02, 0.1, 0.3, 0.6, 0.9), (1.0, 30.0)))

# Maps distinct keys in ascending order to their Bloom filter estimates and exact word counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
Scorer = Callable[[pa.Array, Lookup], Sequence]


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model: n-gram counts and the smoothing that converts them to probabilities."""

    counts: ShardedCounts
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        order: int = 2,
        bits_per_entry: int = 12,
        shard_text_bytes: int = 2**24,
        max_broadcast_bytes: int = 2**28,
    ) -> BloomLanguageModel:
        """Count all n-grams of up to `order` tokens and tune the smoothing parameters.

        The parameters are chosen to maximize the leave-one-out likelihood of the texts. Null text
        is treated as empty and yields one end token; duplicate rows are each counted. A model
        fitted on empty input assigns probability 1 to every token.

        Args:
            bits_per_entry: Bloom filter bits per entry; 12 gives a false positive rate of about 1%.
            shard_text_bytes: Bytes of input text per shard. In shuffle-based scoring, also the size
                of a text block whose n-gram lookups are batched together.
            max_broadcast_bytes: A model up to this size is broadcast, which avoids a shuffle. For a
                larger one, n-grams are shuffled to its shards. The scores are the same either way.
        """
        texts_df = documents.select(sanitize_text(text_column).alias("text"))
        text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shard_count = text_bytes // shard_text_bytes + 1
        partial_counts_df = map_batches(
            texts_df,
            lambda batches: _compute_partial_counts(batches, order, shard_count),
            "shard bigint, are_words boolean, keys binary, counts binary",
        )
        shards_df = materialize(
            partial_counts_df.groupBy("shard").applyInArrow(
                lambda partial_counts: _build_shard(partial_counts, bits_per_entry),
                _SHARD_COLUMNS,
            )
        )
        size_aggs = (
            F.sum(F.octet_length("bits")),
            F.sum(F.octet_length("words")),
            F.sum("tokens"),
        )
        filter_bytes, word_bytes, token_count = (
            total or 0 for total in shards_df.agg(*size_aggs).first()
        )
        broadcasts = None
        if filter_bytes + 2 * word_bytes <= max_broadcast_bytes:
            shard_rows = shards_df.select(
                "shard", "bits", "words", "counts"
            ).toLocalIterator()
            broadcast = documents.sparkSession.sparkContext.broadcast
            broadcasts = {
                shard_id: broadcast(buffers) for shard_id, *buffers in shard_rows
            }
        counts = ShardedCounts(
            shards_df, shard_count, order, shard_text_bytes, broadcasts
        )

        initial_smoothing = Smoothing(
            order, token_count, word_bytes // 8, *_SMOOTHING_GRID[0]
        )
        score_aggs = [
            F.sum(F.col("fits")[index]) for index in range(len(_SMOOTHING_GRID))
        ]
        with scratch_scope(documents.sparkSession):
            grid_scores_df = counts.apply(
                texts_df,
                "text",
                "fits array<double>",
                initial_smoothing.left_out_scores,
            )
            grid_scores = grid_scores_df.agg(*score_aggs).first()
        max_weight, pseudocount = _SMOOTHING_GRID[
            np.argmax([round(score or 0, 3) for score in grid_scores])
        ]
        return cls(
            counts, replace(initial_smoothing, trust=max_weight, hesitation=pseudocount)
        )

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with (n_tokens, n_known, base_score, score).

        `score` is the log10 probability of the whole text under the model. `n_known` and
        `base_score`, an add-half unigram baseline, are computed from exact word counts.

        Null text is scored as empty, and duplicate rows are each scored. Other columns are passed
        through unless they have the same name as an output column.
        """
        return self.counts.apply(
            documents, text_column, _SCORE_COLUMNS, self.smoothing.scores
        )


@dataclass(frozen=True)
class ShardedCounts:
    """Bloom filter and word counts, stored in the scratch table `shards` and broadcast if small."""

    shards: DataFrame
    shard_count: int
    order: int
    block_bytes: int
    broadcasts: dict[int, Broadcast] | None

    def apply(
        self, df: DataFrame, text_column: str, output_schema: str, scorer: Scorer
    ) -> DataFrame:
        """Replace the text with the columns that `scorer` derives from it and its n-gram counts."""
        if self.broadcasts is None:
            return self._apply_at_shards(df, text_column, output_schema, scorer)
        broadcasts = self.broadcasts
        shard_count = self.shard_count

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shard_ids, key_slices = zip(*_split_by_shard(keys, shard_count))
            shards = [
                broadcasts[i].value if i in broadcasts else _EMPTY_SHARD
                for i in shard_ids
            ]
            levels, exact_counts = _probe_shards(shards, key_slices, keys)
            return _dequantize_counts(levels), exact_counts

        inputs = [sanitize_text(text_column)]
        keep = columns_except(df, text_column)
        return derive_columns(
            df,
            inputs,
            output_schema,
            lambda texts: scorer(texts, lookup),
            keep,
            _TEXT_CHUNK_SIZE,
        )

    def _apply_at_shards(
        self, df: DataFrame, text_column: str, output_schema: str, scorer: Scorer
    ) -> DataFrame:
        """Run `apply` with shuffle-based lookups, which supports models of any size.

        A task holds only one shard or one block's counts. Each block of texts deduplicates its
        n-grams and requests them in one packed row per shard. This limits skew, since a hot n-gram
        is requested at most once per block, and lets the responses omit the keys.
        """
        keep = columns_except(df, text_column)
        order = self.order
        selected_df, derivation = Derivation.of(
            df, [sanitize_text(text_column)], output_schema, keep
        )
        blocks_df, block_count = assign_blocks(selected_df, self.block_bytes)

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            requested_keys = _distinct_keys(block, order)
            responses = responses.sort_by("shard")
            levels = _unpack_binary(responses["levels"], np.uint8)
            exact_counts = _unpack_binary(responses["exact"], np.int64)

            def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                indices = np.searchsorted(requested_keys, keys)
                return _dequantize_counts(levels[indices]), exact_counts[indices]

            text_chunks = chunks(
                block.drop_columns("block").to_batches(), _TEXT_CHUNK_SIZE
            )
            scored_batches = [
                derivation.apply(chunk, lambda texts: scorer(texts, lookup))
                for chunk in text_chunks
            ]
            return pa.Table.from_batches(scored_batches)

        grouped_responses = self._answers(blocks_df, block_count).groupBy("asker")
        return (
            blocks_df.groupBy("block")
            .cogroup(grouped_responses)
            .applyInArrow(score_block, derivation.schema)
        )

    def _answers(self, blocks_df: DataFrame, block_count: int) -> DataFrame:
        """Return (asker, shard, levels, exact): the counts per block and shard, in key order."""
        order, shard_count = self.order, self.shard_count

        def build_requests(block: pa.Table) -> pa.Table:
            keys = _distinct_keys(block, order)
            shard_ids, key_slices = zip(*_split_by_shard(keys, shard_count))
            block_ids = pa.repeat(block["block"][0], len(shard_ids))
            packed_keys = [keys[key_slice].tobytes() for key_slice in key_slices]
            return pa.table(
                {"asker": block_ids, "home": shard_ids, "keys": packed_keys}
            )

        replica_count = max(math.ceil(block_count / shard_count / _BLOCKS_PER_COPY), 1)
        requests_df = blocks_df.groupBy("block").applyInArrow(
            build_requests, "asker bigint, home bigint, keys binary"
        )
        salted_requests_df = requests_df.withColumn(
            "turn", (F.col("asker") % replica_count).cast("int")
        )
        replicas_df = self.shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
        )
        return (
            salted_requests_df.groupBy("home", "turn")
            .cogroup(replicas_df.groupBy("shard", "copy"))
            .applyInArrow(
                _lookup_packed_keys,
                "asker bigint, shard bigint, levels binary, exact binary",
            )
        )


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation of each order with the next lower, down to add-half unigrams.

    A context with count c gets the weight `trust` * c / (c + `hesitation`), so `trust` is the
    maximum interpolation weight and `hesitation` is a pseudocount.

    Attributes:
        tokens: The number of training tokens.
        vocabulary: The number of distinct training tokens.
    """

    order: int
    tokens: int
    vocabulary: int
    trust: float
    hesitation: float

    def scores(self, texts: pa.Array, lookup: Lookup) -> tuple:
        """Return (n_tokens, n_known, base_score, score) for each text."""
        sequences, ngrams = _hash_ngrams(texts, self.order)
        keys, inverse = np.unique(ngrams, return_inverse=True)
        estimated_counts, exact_counts = lookup(keys)
        n_known = _sum_per_text(sequences, exact_counts[inverse[0]] > 0)
        base_score = _sum_per_text(
            sequences, np.log10(self._unigram(exact_counts[inverse[0]]))
        )
        (score,) = self._interpolated(
            sequences, estimated_counts[inverse], [(self.trust, self.hesitation)]
        )
        return sequences.sizes - 1, n_known, base_score, score

    def left_out_scores(
        self, texts: pa.Array, lookup: Lookup
    ) -> list[list[np.ndarray]]:
        """Return each training text's leave-one-out score at every point of the smoothing grid."""
        sequences, ngrams = _hash_ngrams(texts, self.order)
        keys, inverse = np.unique(ngrams, return_inverse=True)
        counts = lookup(keys)[0][inverse]
        text_ngram_ids = sequences.owners * len(keys) + inverse
        _, inverse, per_text_counts = np.unique(
            text_ngram_ids, return_inverse=True, return_counts=True
        )
        leave_one_out_counts = np.maximum(
            counts - _dequantize_counts(np.frexp(per_text_counts)[1])[inverse], 0
        )
        return [
            list(
                np.column_stack(
                    self._interpolated(sequences, leave_one_out_counts, _SMOOTHING_GRID)
                )
            )
        ]

    def _interpolated(
        self,
        sequences: HashSequences,
        counts: np.ndarray,
        param_grid: Sequence[tuple[float, float]],
    ) -> list[np.ndarray]:
        """Return the log10 probability of each text for each pair of smoothing parameters."""
        unigram_probs = self._unigram(counts[0])
        positions = sequences.places
        higher_order_counts = []
        for context_len in range(1, self.order):
            context_counts = np.roll(counts[context_len - 1], 1) * (
                positions >= context_len
            )
            # An n-gram is no more frequent than its prefix or suffix; this removes most false positives.
            counts[context_len] = np.minimum(
                counts[context_len], np.minimum(context_counts, counts[context_len - 1])
            )
            higher_order_counts.append((counts[context_len], context_counts))
        scores = []
        for max_weight, pseudocount in param_grid:
            probs = unigram_probs
            for ngram_counts, context_counts in higher_order_counts:
                probs = probs + max_weight * (ngram_counts - context_counts * probs) / (
                    context_counts + pseudocount
                )
            scores.append(_sum_per_text(sequences, np.log10(probs)))
        return scores

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (np.minimum(counts, self.tokens) + 0.5) / (
            self.tokens + 0.5 * (self.vocabulary + 1)
        )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[HashSequences, np.ndarray]:
    """Return the token sequences and, per order, the hash of the n-gram ending at each token.

    Each text is padded with an end token on both sides. An n-gram with too few tokens has key 0.
    """
    words = Words.between_spaces(Characters.of(texts)).hashed()
    tokens = np.insert(words.hashes, np.repeat(words.offsets, 2)[1:-1], _END_TOKEN)
    sequences = HashSequences(tokens, words.offsets + 2 * np.arange(len(words.offsets)))
    ngrams, positions = [tokens], sequences.places
    for context_len in range(1, order):
        ngrams.append(
            mix(np.roll(ngrams[-1], 1) * GOLDEN_RATIO_64 + tokens)
            * (positions >= context_len)
        )
    return sequences, np.stack(ngrams)


def _distinct_keys(block: pa.Table, order: int) -> np.ndarray:
    """Return the sorted, distinct n-gram keys of the texts in the block's first column."""
    text_chunks = chunks(block.to_batches(), _TEXT_CHUNK_SIZE)
    return _count_keys(
        [_hash_ngrams(chunk.column(0), order)[1].ravel() for chunk in text_chunks]
    )[0]


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the values of a binary column and decode them as an array of `dtype`."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _sum_per_text(sequences: HashSequences, values: np.ndarray) -> np.ndarray:
    """Sum the values over each text's tokens, excluding the leading end token."""
    starts = sequences.offsets[:-1]
    return np.add.reduceat(values, starts) - values[starts]


def _dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Map each level to the geometric mean of its minimum and maximum count; level 0 maps to 0."""
    bounds = np.ldexp(1.0, np.arange(64))
    return np.sqrt(bounds / 2 * (bounds - 1)).take(levels)


def _split_by_shard(keys: np.ndarray, shard_count: int) -> Iterator[tuple[int, slice]]:
    """Partition ascending keys by shard, yielding (shard ID, slice of `keys`) pairs."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(shard_ids)).tolist(), len(keys)]
    ):
        yield int(shard_ids[start]), slice(start, stop)


def _compute_partial_counts(batches: Batches, order: int, shard_count: int) -> Batches:
    """Pre-aggregate counts and pack them by shard, so a hot n-gram is emitted once per flush."""
    text_chunks = chunks(batches, _TEXT_CHUNK_SIZE)
    while chunk_group := list(islice(text_chunks, _CHUNKS_PER_FLUSH)):
        unigrams, higher_order_ngrams = [], []
        for chunk in chunk_group:
            sequences, ngrams = _hash_ngrams(chunk["text"], order)
            unigrams.append(ngrams[0][sequences.places > 0])
            higher_order_ngrams.append(ngrams[1:][ngrams[1:] != 0])
        for key_arrays in (unigrams, higher_order_ngrams):
            keys, counts = _count_keys(key_arrays)
            for shard_id, key_slice in _split_by_shard(keys, shard_count):
                packed = [keys[key_slice].tobytes()], [counts[key_slice].tobytes()]
                columns = [[shard_id], [key_arrays is unigrams], *packed]
                yield pa.record_batch(columns, ["shard", "are_words", "keys", "counts"])


def _count_keys(key_arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct keys and their counts, clearing `key_arrays` to free memory."""
    keys = np.concatenate(key_arrays)
    key_arrays.clear()
    keys.sort()
    starts = np.flatnonzero(mark_run_starts(keys)).astype(np.uint32)
    return keys[starts], np.diff(starts, append=np.uint32(len(keys)))


def _merge_partial_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key, returning the sorted, distinct keys and their totals."""
    keys = _unpack_binary(partial_counts["keys"], np.uint64)
    counts = _unpack_binary(partial_counts["counts"], np.uint32)
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys[starts], np.add.reduceat(counts[sort_indices], starts, dtype=np.int64)


def _build_shard(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    keys, counts = _merge_partial_counts(partial_counts)
    levels = np.frexp(counts)[1]
    bits = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            insert(bits, keys[start : start + _KEY_BATCH_SIZE] + np.uint64(level))
    words, word_counts = _merge_partial_counts(
        partial_counts.filter(partial_counts["are_words"])
    )
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            "bits": [bits.tobytes()],
            "words": [words.tobytes()],
            "counts": [word_counts.tobytes()],
            "tokens": [int(word_counts.sum())],
        }
    )


def _probe_shards(
    shards: Sequence[Sequence[bytes]], key_slices: Sequence[slice], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter level and exact word count of each key.

    Each shard serves its own slice of the keys. All are probed together, one level at a time.
    """
    levels = np.zeros(len(keys), np.uint8)
    exact_counts = np.zeros(len(keys), np.int64)
    filters = []
    for shard, key_slice in zip(shards, key_slices):
        bits, words, word_counts = (
            np.frombuffer(buffer, np.uint64) for buffer in shard
        )
        found, word_indices = find(words, keys[key_slice])
        exact_counts[key_slice][found] = word_counts[word_indices]
        filters.append(bits)
    active_indices = np.arange(len(keys))
    shard_offsets = [0, *(key_slice.stop for key_slice in key_slices)]
    for level in range(1, 64):
        probes = keys[active_indices] + np.uint64(level)
        active_indices = active_indices[
            batch_contains(
                filters, np.searchsorted(active_indices, shard_offsets), probes
            )
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels, exact_counts


def _lookup_packed_keys(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up packed keys in a shard, returning one response row per request row."""
    keys = _unpack_binary(questions["keys"], np.uint64)
    shard_columns = ("bits", "words", "counts")
    buffers = (
        [shard[name][0].as_buffer() for name in shard_columns]
        if len(shard)
        else _EMPTY_SHARD
    )
    levels, exact_counts = _probe_shards([buffers], [slice(0, len(keys))], keys)
    sizes = pc.binary_length(questions["keys"]).to_numpy() // keys.itemsize
    responses = {"asker": questions["asker"], "shard": questions["home"]}
    for name, values in {"levels": levels, "exact": exact_counts}.items():
        packed = [
            values[start:stop].tobytes()
            for start, stop in pairwise(sizes_to_offsets(sizes))
        ]
        responses[name] = pa.array(packed, pa.binary())
    return pa.table(responses)
