"""Topic modelling for patent titles."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.ratios import percent
from patentloom.functions.text import title_terms
from patentloom.model.cleaning import INVALID_DATE_YEAR
from patentloom.model.corpus import Corpus
from patentloom.operators.joins import skew_join
from patentloom.operators.partitions import Partitioner
from patentloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    release,
)

# Terms above this document frequency are treated as stop words, such as 'method' or 'for'.
BOILERPLATE_SHARE = 0.05

NO_TOPIC = -1

BLOCK_WORDS = 2_000_000


@dataclass(frozen=True)
class TitleBlocks:
    """Tokenised titles packed into blocks that keep their partitioning during model fitting.

    Attributes:
        words: (block, titles, title, slot), cached with one row per block. Holds the block's title
            ids and, for each word, its title index (`title`) and term index (`slot`).
        terms: (block, slot, term), the distinct terms in each block.
    """

    words: DataFrame
    terms: DataFrame
    parts: Partitioner

    @classmethod
    def pack(
        cls, words: DataFrame, num_blocks: int, partitioner: Partitioner
    ) -> TitleBlocks:
        """Hash-partition (title, term) rows by title into `num_blocks` blocks."""

        def encode_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("title")
            titles = table["title"].combine_chunks().dictionary_encode()
            terms = table["term"].combine_chunks().dictionary_encode()
            columns = [
                titles.dictionary,
                titles.indices,
                terms.indices,
                terms.dictionary,
            ]
            list_arrays = [
                pa.ListArray.from_arrays([0, len(column)], column) for column in columns
            ]
            names = ["block", "titles", "title", "slot", "terms"]
            return pa.table([table["block"][:1], *list_arrays], names=names)

        partitioned_df = partitioner.by(
            words.withColumn("block", F.pmod(F.xxhash64("title"), num_blocks)), "block"
        )
        schema = "block long, titles array<long>, title array<int>, slot array<int>"
        packed_df = partitioned_df.groupBy("block").applyInArrow(
            encode_block, f"{schema}, terms array<string>"
        )
        cached_df = partitioner.keep(packed_df, "block")
        terms = materialize(
            cached_df.select("block", F.posexplode("terms").alias("slot", "term"))
        )
        return cls(cached_df.drop("terms"), terms, partitioner)

    def meet(
        self,
        counts: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its terms' `counts` rows and slots, then apply `func`."""
        grouped_counts = self.parts.by(
            skew_join(self.terms, counts, "term"), "block"
        ).groupBy("block")
        return (
            self.words.groupBy("block")
            .cogroup(grouped_counts)
            .applyInArrow(func, schema)
        )


@dataclass(frozen=True)
class TopicModel:
    """A mixture of unigrams (Nigam et al., 2000). Titles are short, so each has a single topic.

    The model is stored in a DataFrame to support any vocabulary size. In each iteration, a block
    receives the counts for its own terms and emits one row per term, so titles are never shuffled.

    Attributes:
        counts: (term, topic_0, topic_1, ...), the expected count of each term per topic.
        totals: The sum of each topic column after add-one smoothing.
        likelihood: The log likelihood of the titles under the previous iteration's model.
    """

    counts: DataFrame
    totals: dict[str, float]
    likelihood: float

    @classmethod
    def fit(
        cls,
        words: TitleBlocks,
        vocabulary: DataFrame,
        topics: int,
        tolerance: float,
        seed: int,
    ) -> TopicModel:
        """Fit the model by expectation maximisation (EM) over the in-vocabulary `words`.

        Stops when an iteration's likelihood gain is at most `tolerance` times the cumulative gain.
        This avoids stopping early during the slow iterations before the topics separate.
        """
        topic_columns = [f"topic_{topic}" for topic in range(topics)]
        noise_columns = [
            F.pmod(F.xxhash64("term", F.lit(f"{name}/{seed}")), 1000) / 50
            for name in topic_columns
        ]
        initial_counts = vocabulary.select(
            "term", F.lit(0.0), *[10 + noise for noise in noise_columns]
        )
        model = cls._stored(
            initial_counts.toDF("term", "likelihood", *topic_columns)
        )._improved(words)
        history = []
        while True:
            model = model._improved(words)
            history.append(current := model.likelihood)
            if len(history) > 2 and current - history[-2] <= tolerance * abs(
                current - history[0]
            ):
                return model

    def top_terms(self, n: int = 8) -> DataFrame:
        """Return (topic, top_terms) with each topic's `n` most frequent terms, space-separated."""
        counts = self.counts.select(
            "term", F.posexplode(F.array(*self.totals)).alias("topic", "n")
        )
        rank = F.row_number().over(
            Window.partitionBy("topic").orderBy(F.desc("n"), "term")
        )
        sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        top_n_df = counts.withColumn("rank", rank).where(F.col("rank") <= n)
        return top_n_df.groupBy("topic").agg(
            F.array_join(sorted_terms, " ").alias("top_terms")
        )

    def assign(self, words: TitleBlocks) -> DataFrame:
        """Return (title, topic) with the most likely topic for each title that has a known term."""
        score_block = self._scorer()

        def predict_topics(block: pa.Table, counts: pa.Table) -> pa.Table:
            title_idx, _, scores = score_block(block, counts)
            scored_idx = np.unique(title_idx)
            topic_ids = scores.argmax(axis=0)[scored_idx].astype(np.int32)
            return pa.table(
                {
                    "title": block["titles"][0].values.take(scored_idx),
                    "topic": topic_ids,
                }
            )

        return words.meet(self.counts, predict_topics, "title long, topic int")

    @classmethod
    def _stored(cls, counts: DataFrame) -> TopicModel:
        smoothed_sums = {name: F.sum(F.col(name) + 1) for name in counts.columns[2:]}
        materialized_df, totals = materialize_with_metrics(
            counts, likelihood=F.sum("likelihood"), **smoothed_sums
        )
        likelihood = totals.pop("likelihood")
        return cls(materialized_df, totals, likelihood)

    def _scorer(self) -> Callable[[pa.Table, pa.Table], tuple[np.ndarray, ...]]:
        """Build a function that scores a block's titles against each topic.

        It returns each known word's title index and `counts` row index, plus the titles' log
        probabilities by topic. It is a closure, so executors do not need this package installed.
        """
        log_totals = {name: math.log(total or 1) for name, total in self.totals.items()}

        def score_block(block: pa.Table, counts: pa.Table) -> tuple[np.ndarray, ...]:
            title_idx, slots = (
                block[name][0].values.to_numpy() for name in ("title", "slot")
            )
            slot_to_row = np.full(slots.max() + 1, -1)
            slot_to_row[counts["slot"].to_numpy()] = np.arange(len(counts))
            scores = np.empty((len(log_totals), title_idx.max() + 1))
            row_idx = slot_to_row[slots]
            title_idx = title_idx[row_idx >= 0].astype(np.intp)
            row_idx = row_idx[row_idx >= 0]
            for topic, (name, log_total) in enumerate(log_totals.items()):
                log_probs = np.log1p(counts[name].to_numpy()) - log_total
                scores[topic] = np.bincount(
                    title_idx, log_probs[row_idx], scores.shape[1]
                )
            return title_idx, row_idx, scores

        return score_block

    def _improved(self, words: TitleBlocks) -> TopicModel:
        """Run one EM iteration, release this model's counts and return the updated model."""
        score_block = self._scorer()
        value_columns = ["likelihood", *self.totals]

        def compute_expected_counts(block: pa.Table, counts: pa.Table) -> pa.Table:
            title_idx, row_idx, scores = score_block(block, counts)
            max_scores = scores.max(axis=0)
            scores -= max_scores
            posteriors = np.exp(scores, out=scores)
            sum_exp = posteriors.sum(axis=0)
            posteriors /= sum_exp
            title_lengths = np.bincount(title_idx, minlength=len(max_scores)).clip(1)
            title_stats = [(max_scores + np.log(sum_exp)) / title_lengths, *posteriors]
            term_sums = [
                np.bincount(row_idx, stat[title_idx], len(counts)).astype(float)
                for stat in title_stats
            ]
            return pa.table(
                [counts["term"], *term_sums], names=["term", *value_columns]
            )

        schema = ", ".join(
            ["term string", *(f"{name} double" for name in value_columns)]
        )
        by_term = words.meet(self.counts, compute_expected_counts, schema).groupBy(
            "term"
        )
        updated_model = self._stored(
            by_term.agg(*[F.sum(name).alias(name) for name in value_columns])
        )
        release(self.counts)
        return updated_model


def title_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 20,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Discover topics in patent titles and compute each topic's share of patents per year.

    Returns (topic, top_terms, year, patent_count, percentage). The vocabulary contains terms that
    appear in at least two titles and are not stop words. Titles with no vocabulary terms are
    assigned topic -1, so each year's percentages sum to 100.
    """
    patents = Corpus.open(spark, data_dir).patent_titles.where(
        F.col("year") != INVALID_DATE_YEAR
    )
    tokenized_df = patents.select(
        F.monotonically_increasing_id(), "year", title_terms("title")
    )
    titles, title_count = materialize_counted(
        tokenized_df.toDF("title", "year", "terms")
    )
    words = titles.select("title", F.explode("terms").alias("term"))
    in_frequency_range = F.col("count").between(
        2, title_count * max(BOILERPLATE_SHARE, 1 / topics)
    )
    vocabulary = words.groupBy("term").count().where(in_frequency_range)
    word_count = words.count()
    with Partitioner(spark, word_count) as partitioner:
        blocks = TitleBlocks.pack(words, word_count // BLOCK_WORDS + 1, partitioner)
        model = TopicModel.fit(blocks, vocabulary, topics, tolerance, seed)
        assignments = materialize(model.assign(blocks))
    yearly_total = F.sum("count").over(Window.partitionBy("year"))
    return (
        titles.join(assignments, "title", "left")
        .groupBy(F.coalesce("topic", F.lit(NO_TOPIC)).alias("topic"), "year")
        .count()
        .join(model.top_terms(), "topic", "left")
        .select(
            "topic",
            "top_terms",
            "year",
            F.col("count").alias("patent_count"),
            percent(F.col("count"), yearly_total).alias("percentage"),
        )
    )
