"""Predict a patent's primary CPC section from its title terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.text import title_terms
from patentloom.model.corpus import Corpus
from patentloom.operators.joins import semi_join, adaptive_broadcast_join, skew_join
from patentloom.operators.partitions import compute_task_count
from patentloom.sources.scratch import materialize

MAIN_CODE = "0"

# Each word fans out to one row per label, which Spark cannot infer from the partition size.
WORDS_PER_TASK = 200_000


def _to_fixed_point(log_value: Column) -> Column:
    """Convert logs to integer millionths so identical titles score the same in any sum order."""
    return F.floor(log_value * 1e6)


@dataclass(frozen=True)
class TitleClassifier:
    """Multinomial naive Bayes stored in DataFrames to support any vocabulary size.

    Attributes:
        labels: (label, prior, per_term), where `per_term` scores a term unseen for that label.
        terms: (term, label, bonus), where `bonus` is added for a term seen with that label.
    """

    labels: DataFrame
    terms: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 0.3) -> TitleClassifier:
        """Fit the classifier on (label, terms) rows in a single counting pass."""
        # Append a null term to each example so the same aggregation counts examples per label.
        terms_with_sentinel = F.array_append("terms", F.lit(None).cast("string"))
        counts = materialize(
            train_df.select("label", F.explode(terms_with_sentinel).alias("term"))
            .groupBy("label", "term")
            .count()
        )
        is_term = F.col("term").isNotNull()
        label_counts = counts.groupBy("label").agg(
            F.sum(F.when(~is_term, F.col("count"))).alias("examples"),
            F.sum(F.when(is_term, F.col("count")).otherwise(0)).alias("occurrences"),
        )
        vocab_size = counts.agg(F.count_distinct("term") + 1).scalar()
        labels = label_counts.select(
            "label",
            _to_fixed_point(F.log("examples")).alias("prior"),
            _to_fixed_point(
                -F.log(F.col("occurrences") / smoothing + vocab_size)
            ).alias("per_term"),
        )
        bonus = _to_fixed_point(F.log1p(F.col("count") / smoothing)).alias("bonus")
        return cls(labels, counts.where(is_term).select("term", "label", bonus))

    def predict(self, titles: DataFrame, key: str) -> DataFrame:
        """Add a `prediction` column to (key, terms) rows. The key must be unique.

        Only labels seen with at least one of a title's terms are candidates. Titles with no known
        terms fall back to the most frequent label.
        """
        words = titles.select(key, F.explode("terms").alias("term"))
        num_partitions = compute_task_count(
            titles.sparkSession, words.count(), WORDS_PER_TASK
        )
        known_words = (
            semi_join(words, self.terms, "term")
            .repartition(num_partitions, key)
            .withColumn("length", F.count("*").over(Window.partitionBy(key)))
        )
        # If the terms are broadcast, partitioning is preserved and there is no second shuffle.
        bonuses = (
            skew_join(known_words, self.terms, "term")
            .repartition(num_partitions, key)
            .groupBy(key, "length", "label")
            .agg(F.sum("bonus").alias("bonus"))
        )
        score = F.col("prior") + F.col("length") * F.col("per_term") + F.col("bonus")
        predictions = (
            adaptive_broadcast_join(bonuses, self.labels, "label")
            .groupBy(key)
            .agg(F.max_by("label", F.struct(score, "label")).alias("prediction"))
        )
        majority_label = self.labels.agg(
            F.max_by("label", F.struct("prior", "label"))
        ).scalar()
        return titles.join(predictions, key, "left").withColumn(
            "prediction", F.coalesce("prediction", majority_label)
        )


def predict_cpc_section(
    spark: SparkSession, data_dir: str, train_through: int = 2020
) -> DataFrame:
    """Return predicted and actual primary sections for recent, undated and unclassified patents.

    The model is trained only on classified patents up to and including the year `train_through`.
    """
    corpus = Corpus.open(spark, data_dir)
    primary_sections = (
        corpus.raw("raw_cpc")
        .where(F.col("cpc_sequence") == MAIN_CODE)
        .groupBy("patent_id")
        .agg(F.min("cpc_section").alias("label"))
    )
    patents = materialize(
        corpus.patent_titles.join(primary_sections, "patent_id", "left").select(
            "patent_id",
            "label",
            title_terms("title").alias("terms"),
            (
                F.col("label").isNotNull() & F.col("year").between(1, train_through)
            ).alias("trains"),
        )
    )
    classifier = TitleClassifier.fit(patents.where(F.col("trains")))
    return classifier.predict(patents.where(~F.col("trains")), "patent_id").select(
        "patent_id",
        F.col("label").alias("actual_section"),
        F.col("prediction").alias("predicted_section"),
    )
