"""Cluster companies by their distribution of patents across CPC sections."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.corpus import Corpus
from patentloom.operators.joins import skew_join
from patentloom.sources.scratch import materialize

# The sections of the Cooperative Patent Classification.
CPC_SECTIONS = ("A", "B", "C", "D", "E", "F", "G", "H", "Y")


def compute_section_shares(corpus: Corpus) -> DataFrame:
    """Return (company_id, patent_count, mix), where `mix` holds section shares that sum to 1."""
    section = F.col("cpc_section")
    section_flags = (
        corpus.raw("raw_cpc")
        .where(section.isin(*CPC_SECTIONS))
        .groupBy("patent_id")
        .agg(*[F.bool_or(section == name).alias(name) for name in CPC_SECTIONS])
    )
    section_counts = [F.count_if(name) for name in CPC_SECTIONS]
    total = sum(section_counts)
    return (
        skew_join(corpus.company_links.distinct(), section_flags, "patent_id")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("patent_count"),
            F.array(*[count / total for count in section_counts]).alias("mix"),
        )
    )


def cluster_companies(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each classified company a zero-based cluster using k-means on its section shares."""
    section_shares = materialize(compute_section_shares(Corpus.open(spark, data_dir)))
    # KMeans fails without k initial centers, so it needs k distinct points and k init steps.
    k = section_shares.select("mix").distinct().limit(segments).count()
    if k < 2:
        return section_shares.select(
            "company_id", "patent_count", F.lit(0).alias("cluster")
        )
    # Lloyd's algorithm always converges, so the tolerance is the only stopping criterion.
    kmeans = KMeans(k=k, initSteps=k, maxIter=2**31 - 1, tol=1e-3, seed=seed)
    kmeans.setPredictionCol("cluster")
    features_df = section_shares.withColumn("features", array_to_vector(F.col("mix")))
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select("company_id", "patent_count", "cluster")
    )
