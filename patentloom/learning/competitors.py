"""Find each company's closest competitors by patent portfolio similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.base import count_patents
from patentloom.model.corpus import Corpus
from patentloom.operators.neighbours import find_nearest_neighbours
from patentloom.plans.companies import get_company_codes


def approx_nearest_competitors(
    spark: SparkSession, data_dir: str, n: int = 5, min_patents: int = 10
) -> DataFrame:
    """Return up to `n` competitors per company, by cosine similarity of CPC subclass counts.

    Companies with fewer than `min_patents` classified patents are excluded as too small to compare.
    """
    company_codes = get_company_codes(Corpus.open(spark, data_dir), "cpc_subclass")
    eligible_companies = count_patents(company_codes, "company_id").where(
        F.col("patent_count") >= min_patents
    )
    subclass_counts = company_codes.groupBy("company_id", "cpc_subclass").count()
    features = subclass_counts.join(eligible_companies, "company_id", "left_semi").toDF(
        "item", "feature", "weight"
    )
    return find_nearest_neighbours(features, n).toDF(
        "company_id", "competitor_id", "similarity"
    )
