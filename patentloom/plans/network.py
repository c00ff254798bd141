"""Analysis of the co-inventor graph, where an edge connects two inventors who share a patent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.corpus import Corpus
from patentloom.operators.communities import propagate_labels
from patentloom.operators.components import connected_components, assign_group_ids
from patentloom.operators.frames import select_non_null, union_by_name
from patentloom.operators.pagerank import pagerank
from patentloom.operators.pairs import count_shared_groups
from patentloom.operators.ranking import COUNT, leaders
from patentloom.operators.traversal import compute_hop_distances
from patentloom.sources.scratch import materialize


def co_inventor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-inventor pair with its shared patent count and Jaccard similarity."""
    links = Corpus.open(spark, data_dir).inventor_links.distinct()
    union_size = F.col("low_groups") + F.col("high_groups") - F.col("shared")
    return count_shared_groups(links, "patent_id", "inventor_id").select(
        F.col("low").alias("inventor_a"),
        F.col("high").alias("inventor_b"),
        F.col("shared").alias("shared_patents"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def inventor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inventor to a connected component, identified by its smallest inventor ID."""
    corpus = Corpus.open(spark, data_dir)
    components = connected_components(corpus.inventor_links, "patent_id", "inventor_id")
    return assign_group_ids(
        _get_inventor_ids(corpus), components, "inventor_id", "component"
    )


def inventor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inventor to a label propagation community, identified by its smallest ID."""
    corpus = Corpus.open(spark, data_dir)
    labels = propagate_labels(corpus.inventor_links, "patent_id", "inventor_id")
    return assign_group_ids(
        _get_inventor_ids(corpus), labels, "inventor_id", "community"
    )


def inventor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank to within 1% for every inventor with a co-inventor. Scores average 1."""
    return pagerank(
        Corpus.open(spark, data_dir).inventor_links, "patent_id", "inventor_id"
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's hop distance from the most prolific inventor; null if unreachable."""
    corpus = Corpus.open(spark, data_dir)
    links = materialize(corpus.inventor_links.distinct())
    inventor_ids = _get_inventor_ids(corpus)
    counts = (
        union_by_name([inventor_ids, links])
        .groupBy("inventor_id")
        .agg(F.count("patent_id").alias(COUNT))
    )
    distances = compute_hop_distances(
        leaders(counts, "inventor_id", 1), links, "patent_id", "inventor_id"
    )
    return inventor_ids.join(distances, "inventor_id", "left")


def _get_inventor_ids(corpus: Corpus) -> DataFrame:
    return select_non_null(corpus.inventor_records, "inventor_id").distinct()
