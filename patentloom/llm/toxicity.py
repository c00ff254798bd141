"""Toxicity scoring with weak supervision.

1. Lexicons are learned from any available labels and added to the built-in lexicons and patterns.
2. These labelling functions vote on every document, and Spark counts documents per vote pattern.
3. A label model estimates the voters' accuracies and correlations from those counts.
4. A logistic regression is trained on its posterior labels. It uses all words of a text as
   features, so it can generalise beyond the voters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm.batches import (
    to_list_array,
    derive_columns,
    columns_except,
    sanitize_text,
)
from patentloom.llm.fitting import bounded_sample, minimise, sigmoid
from patentloom.llm.label_model import UNLABELLED, LabelModel
from patentloom.llm.minhash import SKETCH_CHUNK_SIZE, SKETCH_COLUMNS, MinHash
from patentloom.llm.toxic_voters import (
    LEXICON_VOTERS,
    TERM_LENGTHS,
    VOTERS,
    LexiconMatches,
    Voters,
)
from patentloom.llm.words import Characters, HashSequences, Words
from patentloom.operators.joins import adaptive_broadcast_join, skew_join
from patentloom.sources.scratch import materialize

_WORD_BUCKETS = 2**16
_PENALTY = 1.0
# Baseline log odds of a text when all weights are zero.
_PRIOR_LOG_ODDS = -3.0
# Assumed fraction of documents containing an abusive term that are toxic. Used to score terms.
_TERM_PRECISION = 0.9
# Coarse MinHash settings, so that near-duplicates almost certainly share an LSH bucket.
_NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, bands=6, band_rows=3)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted voters, label model and classifier weights for toxicity scoring."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        max_training_rows: int = 8_000,
    ) -> ToxicityModel:
        """Fit the model on all documents, using any 0/1 labels in `labels`, which may be empty.

        Null labels, labels with null ids and conflicting labels are ignored. Null text is treated
        as empty. Duplicates of a text share one document's weight in the lexicons. Other columns
        are ignored. If there are no documents, the model gives every text the same low score.

        Args:
            max_training_rows: Maximum size of the classifier's training sample. Each class
                predicted by the label model supplies up to half, reweighted to match the corpus.
        """
        label = named(label_column).cast("int")
        resolved_labels = (
            labels.where(label.isin(0, 1))
            .groupBy(named(id_column).cast("bigint").alias("id"))
            .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        )
        texts = documents.select(
            named(id_column).cast("bigint"), sanitize_text(text_column)
        )
        keyed_docs = adaptive_broadcast_join(
            texts.toDF("id", "text"), resolved_labels, "id", "left"
        ).select(
            F.xxhash64("id", "text").alias("key"),
            F.coalesce("label", F.lit(UNLABELLED)).alias("label"),
            "text",
        )
        voters = _learn_voters(keyed_docs.where(F.col("label") != UNLABELLED))
        votes_df = derive_columns(
            keyed_docs,
            ["text", "label"],
            "votes bigint",
            voters.ballots,
            ["key", "label"],
        )
        materialized_votes = materialize(votes_df)
        label_model, patterns = _fit_label_model(materialized_votes)
        sampled_keys = _sample_training_data(
            materialized_votes, patterns, max_training_rows
        )
        sample = adaptive_broadcast_join(
            keyed_docs, sampled_keys, "key"
        ).dropDuplicates(["key"])
        return cls(voters, label_model, _fit_classifier(sample, voters))

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with `score`, the probability that the text is toxic.

        The score depends only on the full text, and null text is treated as empty. Rows map one to
        one without a shuffle. Other columns are preserved; an existing `score` is overwritten.
        """
        voters, weights = self.voters, self.weights

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [sigmoid(_Features.of(voters.read(texts)).log_odds(weights))]

        passthrough = columns_except(documents, text_column)
        return derive_columns(
            documents,
            [sanitize_text(text_column)],
            "score double",
            score_batch,
            passthrough,
        )


def _learn_voters(labelled: DataFrame) -> Voters:
    """Learn lexicons by scoring each term from the labels of the documents that contain it.

    All terms that meet the strength threshold are collected to the driver, at 16 bytes each.
    """
    weights = materialize(_compute_near_duplicate_weights(labelled))
    toxic_sum = F.sum(F.col("weight") * F.col("label"))
    clean_sum = F.sum(F.expr("weight * (1 - label)"))
    toxic_total, clean_total = (
        total or 0 for total in weights.agg(toxic_sum, clean_sum).first()
    )
    base_rate = min(
        (toxic_total + 1) / (toxic_total + clean_total + 2), _TERM_PRECISION
    )
    gain = math.log(_TERM_PRECISION / base_rate)
    loss = math.log((1 - base_rate) / (1 - _TERM_PRECISION))
    # Each toxic document contributes roughly 100 terms, any of which could score high by chance.
    threshold = math.log(100 * (toxic_total + 1))

    weighted = adaptive_broadcast_join(
        labelled, weights.select("key", F.col("share").alias("weight")), "key"
    )
    doc_terms = derive_columns(
        weighted,
        ["text"],
        "terms array<bigint>",
        _extract_distinct_terms,
        ["label", "weight"],
    )
    strength = F.round(gain * toxic_sum - loss * clean_sum, 6).alias("strength")
    strong_terms = (
        doc_terms.select(F.explode("terms").alias("term"), "label", "weight")
        .groupBy("term")
        .agg(strength, F.least(clean_sum, F.lit(1)).alias("spared"))
        # Keep any term that would reach the "likely" tier with one clean document left out.
        .where(F.col("strength") + loss * F.col("spared") >= threshold / 2)
        .select("term", "strength")
        .toArrow()
    )
    terms = strong_terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Voters(
        terms[order], strong_terms["strength"].to_numpy()[order], gain, loss, threshold
    )


def _compute_near_duplicate_weights(labelled: DataFrame) -> DataFrame:
    """Return (key, label, share, weight), splitting one document's weight among near-duplicates.

    Otherwise every word of a heavily duplicated toxic text would look abusive. `share` is the
    weight of a single row, and `weight` is the total over all rows with that key.
    """
    key_columns = ["key", "label"]
    sketches = derive_columns(
        labelled,
        ["text"],
        SKETCH_COLUMNS,
        _NEAR_DUPLICATE_MINHASH.sketch,
        key_columns,
        SKETCH_CHUNK_SIZE,
    )
    doc_buckets = materialize(
        sketches.select(*key_columns, F.explode("buckets").alias("bucket"))
    )
    with_bucket_sizes = skew_join(
        doc_buckets, doc_buckets.groupBy("bucket").count(), "bucket"
    )
    row_weight = 1 / F.max("count")
    row_count = F.count("*") / _NEAR_DUPLICATE_MINHASH.bands
    return with_bucket_sizes.groupBy(key_columns).agg(
        row_weight.alias("share"), (row_weight * row_count).alias("weight")
    )


def _extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
    words = Words.alphanumeric(Characters.of(texts))
    hashed_forms = np.column_stack(
        [words.hashed(length).hashes for length in TERM_LENGTHS.values()]
    )
    terms = HashSequences(
        hashed_forms.ravel(), words.offsets * len(TERM_LENGTHS)
    ).as_sets()
    return [to_list_array(terms.hashes.view(np.int64), terms.offsets)]


def _fit_label_model(votes_df: DataFrame) -> tuple[LabelModel, pa.Table]:
    """Fit the label model and return it with a (votes, label, count, posterior) table.

    The table has one row per vote pattern and label, so at most 3 * 2**len(VOTERS) rows.
    """
    sort_keys = [("votes", "ascending"), ("label", "ascending")]
    patterns = votes_df.groupBy("votes", "label").count().toArrow().sort_by(sort_keys)
    bitmasks, labels, counts = (column.to_numpy() for column in patterns.columns)
    votes = bitmasks[:, None] >> np.arange(len(VOTERS)) & 1
    initial_posteriors = 1 - 0.6 ** votes[:, : len(LEXICON_VOTERS)].sum(axis=1)
    model = LabelModel.fit(votes, counts, labels, initial_posteriors)
    posteriors = np.where(labels == UNLABELLED, model.posterior(votes), labels)
    return model, patterns.append_column(
        "posterior", pa.array(posteriors, pa.float64())
    )


def _sample_training_data(
    votes_df: DataFrame, patterns: pa.Table, max_rows: int
) -> DataFrame:
    """Return a stratified sample of (key, posterior, weight).

    Documents are split at a posterior of 0.5, and each stratum supplies up to half of `max_rows`.
    """
    posteriors_df = votes_df.join(
        F.broadcast(votes_df.sparkSession.createDataFrame(patterns)), ["votes", "label"]
    ).select("key", "posterior")
    is_toxic = patterns["posterior"].to_numpy() >= 0.5
    counts = patterns["count"].to_numpy()
    samples = [
        bounded_sample(
            posteriors_df.where((F.col("posterior") >= 0.5) == stratum), max_rows // 2
        ).withColumn(
            "weight",
            F.lit(max(float(counts[is_toxic == stratum].sum()) / (max_rows // 2), 1.0)),
        )
        for stratum in (False, True)
    ]
    return samples[0].union(samples[1]).distinct()


def _fit_classifier(sample: DataFrame, voters: Voters) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights."""

    def extract_features(texts: pa.Array, labels: pa.Array) -> list:
        features = _Features.of(voters.read(texts, labels.to_numpy()))
        return [
            list(features.summary),
            to_list_array(features.buckets.astype("i4"), features.offsets),
        ]

    schema = "summary array<double>, buckets array<int>"
    passthrough = ["key", "posterior", "weight"]
    table = (
        derive_columns(sample, ["text", "label"], schema, extract_features, passthrough)
        .toArrow()
        .sort_by("key")
    )
    if not len(table):
        return np.zeros(_Features.of(voters.read(pa.array([""]))).size)
    _, targets, sample_weights, summary, buckets = (
        column.combine_chunks() for column in table.columns
    )
    targets, sample_weights = (
        targets.to_numpy(),
        sample_weights.to_numpy() / sample_weights.to_numpy().mean(),
    )
    summary_matrix = summary.values.to_numpy().reshape(len(table), -1)
    features = _Features(
        summary_matrix, buckets.values.to_numpy(), buckets.offsets.to_numpy()
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.log_odds(weights)
        loss = sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return loss, features.gradient(sample_weights * (sigmoid(log_odds) - targets))

    return minimise(loss_and_gradient, features.size, _PENALTY)


@dataclass(frozen=True)
class _Features:
    """Per-text features: length and lexicon hit statistics, and a unit-norm hashed bag of words."""

    summary: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, matches: LexiconMatches) -> _Features:
        words, hits = matches
        lengths = words.sizes[:, None] + 1
        hit_percent = np.minimum(100 * hits / lengths, 2)
        stats = [
            lengths > 0,
            np.log10(lengths),
            hits > 0,
            hits > 1,
            np.log1p(hits),
            hit_percent,
        ]
        bucket_sets = HashSequences(
            words.hashes % np.uint64(_WORD_BUCKETS), words.offsets
        ).as_sets()
        return cls(
            np.hstack(stats), bucket_sets.hashes.view(np.int64), bucket_sets.offsets
        )

    @property
    def size(self) -> int:
        return _WORD_BUCKETS + self.summary.shape[1]

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.offsets)
        word_scores = np.add.reduceat(
            np.append(weights[self.buckets], 0), self.offsets[:-1]
        ) * (sizes > 0)
        summary_scores = self.summary @ weights[_WORD_BUCKETS:]
        return (
            _PRIOR_LOG_ODDS
            + summary_scores
            + word_scores / np.sqrt(np.maximum(sizes, 1))
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.offsets)
        scaled_errors = np.repeat(errors / np.sqrt(np.maximum(sizes, 1)), sizes)
        bucket_gradient = np.bincount(self.buckets, scaled_errors, _WORD_BUCKETS)
        return np.concatenate([bucket_gradient, errors @ self.summary])
