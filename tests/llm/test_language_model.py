"""Tests for the Bloom filter language model, checked against exact n-gram counts."""

import math
import random
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pytest

from patentloom.llm import bloom, queries
from patentloom.llm.batches import assign_blocks
from patentloom.llm.language_model import BloomLanguageModel, Smoothing
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

END_MARKER = b" "


def tokens(text: str | None) -> list[bytes]:
    return [END_MARKER, *(text or "").encode().lower().split(), END_MARKER]


def brute_force_score(train_texts: list[str], text: str, smoothing: Smoothing) -> float:
    """Compute the smoothed log10 probability of a text from quantised in-memory n-gram counts."""
    order = smoothing.order
    counts = Counter(
        tuple(sequence[start : end + 1])
        for sequence in map(tokens, train_texts)
        for end in range(1, len(sequence))
        for start in range(max(end - order + 1, 0), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def get_quantised_count(ngram: list[bytes]) -> float:
        level = counts[tuple(ngram)].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    log_prob, sequence = 0.0, tokens(text)
    for end in range(1, len(sequence)):
        prob = (get_quantised_count([sequence[end]]) + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for start in reversed(range(max(end - order + 1, 0), end)):
            if context_count := get_quantised_count(sequence[start:end]):
                weight = (
                    smoothing.trust
                    * context_count
                    / (context_count + smoothing.hesitation)
                )
                prob += weight * (
                    get_quantised_count(sequence[start : end + 1]) / context_count
                    - prob
                )
        log_prob += math.log10(prob)
    return log_prob


def markov_text(seed: int) -> str:
    """Generate text from a 200-word Markov chain with three successors per word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(60):
        word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 200)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(100_000, dtype=np.uint64)
    bits = np.zeros(50_000 * 12 // 64, np.uint64)
    bloom.insert(bits, keys[::2])
    assert bloom.contains(bits, keys[::2]).all()
    assert bloom.contains(bits, keys[1::2]).mean() < 0.015


def test_batch_contains_matches_per_filter_lookups():
    keys = np.arange(3000, dtype=np.uint64)
    offsets = np.array([0, 1000, 1000, 3000])
    filters = [np.zeros(size, np.uint64) for size in (40, 1, 300)]
    expected = []
    for bits, filter_keys in zip(filters, np.split(keys, offsets[1:-1])):
        bloom.insert(bits, filter_keys[::2])
        expected.extend(bloom.contains(bits, filter_keys))
    assert bloom.batch_contains(filters, offsets, keys).tolist() == expected


def test_exact_columns_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        reference_sql = (files("patentloom.llm") / "sql/unigram_scores.sql").read_text(
            "utf-8"
        )
        expected = connection.sql(reference_sql).fetchall()
    assert_same_rows(
        queries.language_model_scores(spark, data_dir).drop("score"), expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**28])
def test_scores_match_brute_force(table, max_broadcast_bytes):
    train_texts = [*map(markov_text, range(40)), "", "W0 w0"]
    texts = list(
        enumerate([*train_texts[-4:], markov_text(99), generate_text(9, seed=0)])
    )
    model = BloomLanguageModel.fit(
        table("text string", zip(train_texts)),
        order=3,
        bits_per_entry=2048,
        shard_text_bytes=2000,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    scores_df = model.score(table("id int, text string", texts))
    expected = [
        (text_id, brute_force_score(train_texts, text, model.smoothing))
        for text_id, text in texts
    ]
    assert model.counts.shard_count > 3
    assert_same_rows(scores_df.select("id", "score"), expected)


def test_held_out_text_scores_higher_than_shuffled_text(table):
    model = BloomLanguageModel.fit(
        table("text string", zip(map(markov_text, range(300))))
    )
    held_out = [markov_text(seed) for seed in range(300, 320)]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 61)) for text in held_out
    ]
    texts_df = table("id int, text string", enumerate(held_out + shuffled))
    rows = sorted(model.score(texts_df).collect())
    assert all(row.score > row.base_score + 30 for row in rows[:20])
    assert model.smoothing.trust == 0.9
    assert min(row.score for row in rows[:20]) > max(row.score for row in rows[20:])


def test_uninformative_contexts_get_low_interpolation_weight(table):
    """Repetition within a document must not be mistaken for word order shared across documents."""
    words = [f"w{word_id} " for word_id in range(200)]
    texts = [
        "".join(random.Random(seed).choices(words, k=20)) * 5 for seed in range(200)
    ]
    assert (
        BloomLanguageModel.fit(table("text string", zip(texts))).smoothing.trust == 0.02
    )


def test_edge_case_scores_match_with_and_without_broadcast(odd_documents):
    model = BloomLanguageModel.fit(odd_documents)
    scores_df = model.score(odd_documents)
    expected_counts = [
        (doc_id, len(tokens(text)) - 1, len(tokens(text)) - 1)
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        scores_df.where("score < 0").select("doc_id", "n_tokens", "n_known"),
        expected_counts,
    )
    sharded_model = BloomLanguageModel.fit(odd_documents, max_broadcast_bytes=0)
    assert_same_rows(sharded_model.score(odd_documents), scores_df)


def test_replicated_shards_match_broadcast_on_large_corpus(table):
    train_df = table("text string", zip(map(markov_text, range(20))))
    texts_df = table(
        "id int, text string", enumerate([*map(markov_text, range(150)), *["w0"] * 75])
    )
    sharded_model, broadcast_model = (
        BloomLanguageModel.fit(
            train_df, shard_text_bytes=2000, max_broadcast_bytes=limit
        )
        for limit in (0, 2**28)
    )
    assert_same_rows(sharded_model.score(texts_df), broadcast_model.score(texts_df))


def test_duplicate_rows_do_not_skew_block_sizes(table):
    blocks_df, num_blocks = assign_blocks(
        table("text string", [("the same text",)] * 2000), 9000
    )
    sizes = [size for _, size in blocks_df.groupBy("block").count().collect()]
    assert len(sizes) == num_blocks == 11 and sum(sizes) == 2000 and max(sizes) < 250


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**28])
def test_empty_model_has_no_known_tokens(no_documents, table, max_broadcast_bytes):
    model = BloomLanguageModel.fit(
        no_documents, max_broadcast_bytes=max_broadcast_bytes
    )
    assert model.score(no_documents).collect() == []
    assert_same_rows(model.score(table("text string", [("a b",)])), [(3, 0, 0.0, 0.0)])
