"""Patent metrics by CPC classification code and WIPO technology field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.corpus import Corpus
from patentloom.operators.frames import select_non_null, union_by_name
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import count_shared_groups
from patentloom.operators.ranking import COUNT, LEADERBOARD_ROWS, labels_in_top, leaders
from patentloom.sources.scratch import materialize

CPC_LEVELS = ("cpc_section", "cpc_class", "cpc_subclass")
FIELD = "wipo_field_title"


def section_counts(cpc: DataFrame) -> DataFrame:
    """Return (cpc_section, count), sorted by section. Counts all rows, not distinct patents."""
    return (
        select_non_null(cpc, "cpc_section")
        .groupBy("cpc_section")
        .count()
        .orderBy("cpc_section")
    )


def leading_fields(wipo: DataFrame, n: int = LEADERBOARD_ROWS) -> DataFrame:
    """Return the top `n` fields by row count. `patent_count` includes duplicate patents."""
    counts = select_non_null(wipo, FIELD).groupBy(FIELD).agg(F.count("*").alias(COUNT))
    return leaders(counts, FIELD, n)


def cpc_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct patents per subclass, class and section, with a total at depth 0.

    Rows missing any of the three codes are excluded. A patent can have several codes, so patent
    counts are not additive across levels.
    """
    valid_cpc = Corpus.open(spark, data_dir).raw("raw_cpc").dropna(subset=CPC_LEVELS)
    depth = sum(F.col(level).isNotNull().cast("int") for level in CPC_LEVELS)
    level_counts = valid_cpc.rollup(*CPC_LEVELS).agg(
        F.count("*").alias("row_count"), F.count_distinct("patent_id").alias(COUNT)
    )
    # A rollup of empty input has no grand total row, so union a zero row to guarantee one.
    zero_total = spark.range(1, numPartitions=1).select(
        F.lit(0).alias("row_count"), F.lit(0).alias(COUNT)
    )
    return (
        union_by_name([level_counts, zero_total])
        .groupBy(depth.alias("depth"), *CPC_LEVELS)
        .agg(F.sum("row_count").alias("row_count"), F.sum(COUNT).alias(COUNT))
    )


def field_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top company, top-five share and Herfindahl index for each field.

    `holdings` sums each company's distinct patents in the field; a co-owned patent counts for each
    owner. `concentration` is the sum of squared company shares and is 1 for a monopoly.
    """
    corpus = Corpus.open(spark, data_dir)
    patents_per_company = (
        skew_join(corpus.company_links.distinct(), corpus.wipo_fields, "patent_id")
        .groupBy(FIELD, "company_id")
        .agg(F.count("*").alias(COUNT))
    )
    frequencies = (
        patents_per_company.groupBy(FIELD, COUNT)
        .agg(F.count("*").alias("labels"), F.max("company_id").alias("company_id"))
        .withColumn("leading", labels_in_top(5, [FIELD]))
    )
    patent_count = F.col(COUNT)
    company_count = F.col("labels")
    total = F.sum(patent_count * company_count)
    return frequencies.groupBy(FIELD).agg(
        F.sum(company_count).alias("company_count"),
        total.alias("holdings"),
        F.max_by("company_id", COUNT).alias("leader_id"),
        (F.sum(patent_count * F.col("leading")) / total).alias("top_five_share"),
        (F.sum(patent_count**2 * company_count) / total**2).alias("concentration"),
    )


def subclass_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subclass pairs that share patents, with their `lift` (observed / expected count)."""
    codes = materialize(Corpus.open(spark, data_dir).cpc_codes("cpc_subclass"))
    total_patents = codes.agg(F.count_distinct("patent_id")).scalar()
    lift = F.col("shared") / F.col("low_groups") * total_patents / F.col("high_groups")
    return count_shared_groups(codes, "patent_id", "cpc_subclass").select(
        F.col("low").alias("subclass_a"),
        F.col("high").alias("subclass_b"),
        F.col("shared").alias(COUNT),
        lift.alias("lift"),
    )
