"""Data quality audits for rows dropped by cleaning, missing links and name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import strict_date
from patentloom.functions.fields import named
from patentloom.model.corpus import Corpus
from patentloom.operators.frames import union_by_name, union_with_label
from patentloom.operators.joins import skew_join
from patentloom.sources.inputs import TSV_FILES

# Maps each audited table to its raw input, its key column and the columns used by cleaning.
KEYED_INPUTS = {
    "patents": ("raw_patents", "patent_id", ("patent_title", "patent_date")),
    "inventors": (
        "raw_inventors",
        "inventor_id",
        ("disambig_inventor_name_first", "disambig_inventor_name_last", "location_id"),
    ),
    "companies": ("raw_assignees", "assignee_id", ("raw_assignee_organization",)),
    "locations": ("raw_locations", "location_id", ("disambig_country",)),
}

# The first three belong to the relationships table.
FOREIGN_KEYS = (
    "patent_id",
    "inventor_id",
    "company_id",
    "inventor_location_id",
    "cpc_patent_id",
    "wipo_patent_id",
)


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def _build_placeholder_rows(spark: SparkSession, **labels: Sequence[str]) -> DataFrame:
    """Build a zero-weight row per label, so that empty inputs still appear in the report."""
    zipped = F.arrays_zip(
        *[F.lit(list(values)).alias(name) for name, values in labels.items()]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(zipped), F.lit(0).alias("weight")
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input's null and duplicate keys, which cleaning drops to enforce primary keys.

    `duplicate_keys` counts the keys that appear in multiple rows, and `surplus_rows` counts their
    rows beyond the first.
    """
    corpus = Corpus.open(spark, data_dir)
    keys = {
        name: corpus.raw(table).select(
            F.col(key).alias("key"), F.lit(1).alias("weight")
        )
        for name, (table, key, _) in KEYED_INPUTS.items()
    }
    weighted = union_by_name(
        [
            union_with_label("table_name", keys),
            _build_placeholder_rows(spark, table_name=keys),
        ]
    )
    per_key = weighted.groupBy("table_name", "key").agg(F.sum("weight").alias("rows"))
    row_count = F.col("rows")
    has_key = F.col("key").isNotNull()
    return per_key.groupBy("table_name").agg(
        F.sum(row_count).alias("row_count"),
        _sum_if(~has_key, row_count).alias("null_keys"),
        F.count_if(has_key & (row_count > 1)).alias("duplicate_keys"),
        _sum_if(has_key, row_count - 1).alias("surplus_rows"),
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relationship, inventor and classification rows that reference a missing parent.

    Relationships are counted without building the table: each inventor link is weighted by its
    patent's number of company links, and vice versa. Child and parent rows are then matched in a
    single aggregation by key.
    """
    corpus = Corpus.open(spark, data_dir)
    inventors = corpus.inventor_links.distinct()
    companies = corpus.company_links.distinct()

    def with_fanout(links: DataFrame, other_links: DataFrame) -> DataFrame:
        return skew_join(links, other_links.groupBy("patent_id").count(), "patent_id")

    def unpivot_keys(df: DataFrame, weight: Column, **columns: str) -> DataFrame:
        renamed = df.select(weight, *columns.values()).toDF("weight", *columns)
        return renamed.unpivot("weight", None, "foreign_key", "key").where(
            F.isnotnull("key")
        )

    fanout = F.col("count")
    child_weight = F.lit(1)
    parent_weight = F.lit(0)
    patent_keys = dict.fromkeys(
        ["patent_id", "cpc_patent_id", "wipo_patent_id"], "patent_id"
    )
    by_inventor = with_fanout(inventors, companies)
    by_company = with_fanout(companies, inventors)
    weighted_keys = union_by_name(
        [
            unpivot_keys(
                by_inventor, fanout, patent_id="patent_id", inventor_id="inventor_id"
            ),
            unpivot_keys(by_company, fanout, company_id="company_id"),
            unpivot_keys(
                corpus.inventor_records,
                child_weight,
                inventor_location_id="location_id",
            ),
            unpivot_keys(
                corpus.raw("raw_cpc"), child_weight, cpc_patent_id="patent_id"
            ),
            unpivot_keys(
                corpus.raw("raw_wipo"), child_weight, wipo_patent_id="patent_id"
            ),
            unpivot_keys(corpus.patent_records, parent_weight, **patent_keys),
            unpivot_keys(
                corpus.inventor_records, parent_weight, inventor_id="inventor_id"
            ),
            unpivot_keys(
                corpus.assignee_records, parent_weight, company_id="company_id"
            ),
            unpivot_keys(
                corpus.raw("raw_locations"),
                parent_weight,
                inventor_location_id="location_id",
            ),
            _build_placeholder_rows(spark, foreign_key=FOREIGN_KEYS),
        ]
    )
    per_key = weighted_keys.groupBy("foreign_key", "key").agg(
        F.sum("weight").alias("rows"), (F.min("weight") > 0).alias("orphaned")
    )
    return per_key.groupBy("foreign_key").agg(
        F.sum("rows").alias("checked_rows"),
        _sum_if(F.col("orphaned"), F.col("rows")).alias("orphan_rows"),
        F.count_if("orphaned").alias("orphan_keys"),
    )


def audit_conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicates, where keeping only the first row loses information.

    Only the raw values of the columns used by cleaning are compared. `variants` counts an id's
    distinct value combinations, and `differing_rows` counts the rows that differ from the one at
    `kept_line_no`.
    """
    corpus = Corpus.open(spark, data_dir)
    contents = {
        name: corpus.raw(table).select(
            F.col(key).alias("id"), F.array(*value_cols).alias("content"), "line_no"
        )
        for name, (table, key, value_cols) in KEYED_INPUTS.items()
    }
    variants = (
        union_with_label("table_name", contents)
        .where(F.col("id").isNotNull())
        .groupBy("table_name", "id", "content")
        .agg(F.count("*").alias("rows"), F.min("line_no").alias("line_no"))
    )
    per_id = variants.groupBy("table_name", "id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("variants"),
        F.min("line_no").alias("kept_line_no"),
        (F.sum("rows") - F.min_by("rows", "line_no")).alias("differing_rows"),
    )
    return per_id.where(F.col("variants") > 1)


def audit_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents that have no year, grouped by the date format of their first record.

    `shape` masks each digit as 9 and each run of letters as a. `recoverable` counts patents with a
    valid date in a later record. A dominant shape indicates the input's actual date format.
    """
    records = (
        Corpus.open(spark, data_dir).raw("raw_patents").where(F.isnotnull("patent_id"))
    )
    is_valid = strict_date(F.col("patent_date")).isNotNull()
    patents = records.groupBy("patent_id").agg(
        F.min_by("patent_date", "line_no").alias("text"),
        F.bool_or(is_valid).alias("recoverable"),
    )
    format_mask = F.regexp_replace(
        F.regexp_replace("text", "[0-9]", "9"), "[A-Za-z]+", "a"
    )
    return (
        patents.where(strict_date(F.col("text")).isNull())
        .groupBy(format_mask.alias("shape"))
        .agg(
            F.count("*").alias("patent_count"),
            F.count_if("recoverable").alias("recoverable"),
            F.min("text").alias("example"),
        )
    )


def audit_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly inventor and company link coverage, to show what the leaderboards exclude."""
    corpus = Corpus.open(spark, data_dir)

    def flag_linked_patents(links: DataFrame, flag_col: str) -> DataFrame:
        return links.select("patent_id").distinct().withColumn(flag_col, F.lit(True))

    patents = corpus.patent_years.join(
        flag_linked_patents(corpus.inventor_links, "invented"), "patent_id", "left"
    ).join(flag_linked_patents(corpus.company_links, "owned"), "patent_id", "left")
    has_inventor = F.col("invented").isNotNull()
    has_company = F.col("owned").isNotNull()
    return patents.groupBy("year").agg(
        F.count("*").alias("patent_count"),
        F.count_if(has_inventor & has_company).alias("with_both"),
        F.count_if(has_inventor & ~has_company).alias("inventor_only"),
        F.count_if(~has_inventor & has_company).alias("company_only"),
        F.count_if(~has_inventor & ~has_company).alias("with_neither"),
    )


def audit_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaderboard names shared by multiple ids, with the largest count of any single id.

    Only ids with a linked patent are included. The difference between `patent_count` and
    `largest_single_count` is how much grouping by name inflates the leaderboard count.
    """
    corpus = Corpus.open(spark, data_dir)

    def get_shared_name_links(id_col: str, names: DataFrame) -> DataFrame:
        duplicate_names = names.groupBy("name").count().where(F.col("count") > 1)
        collisions = skew_join(names, duplicate_names, "name", "left_semi")
        return skew_join(corpus.linked(id_col), collisions, id_col).withColumnRenamed(
            id_col, "id"
        )

    entities = {
        "inventor": get_shared_name_links("inventor_id", corpus.inventor_names),
        "company": get_shared_name_links("company_id", corpus.companies),
    }
    by_name = ["entity", "name"]
    by_id = ["entity", "name", "id"]
    counts = (
        union_with_label("entity", entities)
        .groupingSets([by_name, by_id], *by_id)
        .agg(F.count_distinct("patent_id").alias("patents"))
    )
    is_name_total = F.col("id").isNull()
    per_name = counts.groupBy(*by_name).agg(
        F.count("id").alias("id_count"),
        F.max(F.when(is_name_total, F.col("patents"))).alias("patent_count"),
        F.max(F.when(~is_name_total, F.col("patents"))).alias("largest_single_count"),
    )
    return per_name.where(F.col("id_count") > 1)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the six inputs in one scan.

    Reports each column's row count, null count, distinct count and maximum length.
    """
    corpus = Corpus.open(spark, data_dir)
    raw_dfs = {table: corpus.raw(table).drop("line_no") for table in TSV_FILES}
    unpivoted = {
        table: df.unpivot(
            [], [named(name) for name in df.columns], "column_name", "value"
        )
        for table, df in raw_dfs.items()
    }
    tables, columns = zip(
        *[(table, name) for table in raw_dfs for name in raw_dfs[table].columns]
    )
    weighted = union_by_name(
        [
            union_with_label("table_name", unpivoted).withColumn("weight", F.lit(1)),
            _build_placeholder_rows(spark, table_name=tables, column_name=columns),
        ]
    )
    per_value = weighted.groupBy("table_name", "column_name", "value").agg(
        F.sum("weight").alias("rows")
    )
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        _sum_if(F.col("value").isNull(), F.col("rows")).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
