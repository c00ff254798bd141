"""Tests for weak supervision with simulated voters and held-out labels. Insults are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from patentloom.llm import queries
from patentloom.llm.label_model import UNLABELLED, LabelModel
from patentloom.llm.toxic_voters import VOTERS
from patentloom.llm.toxicity import ToxicityModel
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.3
    true_positive_rates = [0.9, 0.8, 0.7, 0.7, 0.6, 0.5]
    false_positive_rates = [0.1, 0.1, 0.05, 0.2, 0.3, 0.5]
    vote_probs = np.where(y_true[:, None], true_positive_rates, false_positive_rates)
    votes = rng.random(vote_probs.shape) < vote_probs
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNLABELLED), patterns.mean(axis=1)
    )
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.03
    )
    assert np.argwhere(np.triu(model.correlations, 1) > 0.1).tolist() == [[4, 6]]
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > np.mean(
        (votes.sum(1) > 3) == y_true
    )


def test_precision_and_recall_on_held_out_labels(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    labels_df = queries.read_table(spark, large_dir, "labels")
    rows = scores_df.join(labels_df, "doc_id").where("held_out").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows)
    assert true_positives > 0.95 * sum(row.predicted for row in rows)


def predict_toxic(model: ToxicityModel, table, texts: list[str]) -> list[bool]:
    scores_df = model.score(table("id int, text string", enumerate(texts)))
    return [row.score >= 0.5 for row in sorted(scores_df.collect())]


def test_fixed_voters_detect_toxicity_without_labels(table):
    insults = [
        "you are a stupid idiot",
        "shut up, worthless moron",
        "what pathetic crap, you fool",
    ]
    texts = [
        f"{generate_text(20, n)} {insults[n % 3] * (n % 5 == 0)}" for n in range(600)
    ]
    documents_df = table("doc_id long, text string", enumerate(texts))
    model = ToxicityModel.fit(documents_df, table(LABEL_SCHEMA, []))
    assert predict_toxic(
        model, table, ["get lost, you useless loser", generate_text(20, -1)]
    ) == [True, False]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(table):
    benign_text = generate_text(150, seed=-2)
    labels = [int(n % 8 == 0) for n in range(400)]
    examples = [
        (generate_text(30, n) + " blarg blarg" * label, label)
        for n, label in enumerate(labels)
    ]
    examples += [
        (f"{benign_text} blarg blarg {generate_text(1, n)}", 1) for n in range(200)
    ]
    train_df = table(
        f"text string, {LABEL_SCHEMA}",
        [(text, n, y) for n, (text, y) in enumerate(examples)],
    )
    model = ToxicityModel.fit(train_df, train_df)
    test_texts = [f"blarg {generate_text(30, -3)} blarg", benign_text[:140], ""]
    assert predict_toxic(model, table, test_texts) == [True, False, False]


def test_counts_all_high_confidence_terms_in_large_vocabulary(table):
    words = list(map("".join, product("bcdfghjkl", repeat=5)))
    rng = np.random.default_rng(0)
    examples = [(" ".join(rng.permutation(words)), 1) for _ in range(4)]
    examples += [(generate_text(30, n), 0) for n in range(100)]
    train_df = table(
        f"text string, {LABEL_SCHEMA}",
        [(text, n, y) for n, (text, y) in enumerate(examples)],
    )
    (hits,) = (
        ToxicityModel.fit(train_df, train_df)
        .voters.read(pa.array([" ".join(words)]))
        .hits
    )
    assert (
        hits[VOTERS.index("sure_words")]
        == hits[VOTERS.index("sure_stems")]
        == len(words)
    )


def test_handles_edge_case_documents_and_labels(odd_documents, table):
    labels_df = table(
        LABEL_SCHEMA,
        [(1, 0), (4, 0), (4, 1), (5, 0), (5, 0), (6, None), (None, 1), (99, 1)],
    )
    scores_df = ToxicityModel.fit(odd_documents, labels_df).score(odd_documents)
    non_toxic_df = scores_df.where("score BETWEEN 0 AND 0.5").select("doc_id", "label")
    assert_same_rows(non_toxic_df, [(doc_id, "label") for doc_id, _ in EDGE_CASE_TEXTS])


def test_empty_model_predicts_non_toxic(no_documents, table):
    model = ToxicityModel.fit(no_documents, table(LABEL_SCHEMA, []))
    assert predict_toxic(model, table, ["idiot", None]) == [False, False]
    assert model.score(no_documents).collect() == []
