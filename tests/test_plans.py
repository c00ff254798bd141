"""Tests that physical plans scale to large and skewed inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from patentloom.jobs import panels, reports
from patentloom.operators import joins
from patentloom.operators.joins import skew_join, tiled_join
from patentloom.operators.pairs import generate_member_pairs
from patentloom.operators.ranking import top_n_per_group
from patentloom.plans import deliveries, distributions, rankings, tables, trends


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def nothing_is_small(settings):
    """Lower Spark's size thresholds so that small test data is planned like a large dataset."""
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(conf):
        yield


@pytest.mark.parametrize("kind", ["string", "long"])
def test_skew_join_splits_hot_key_across_partitions(spark, nothing_is_small, kind):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast(kind)
    facts_df = spark.range(90_000, numPartitions=16).select("id", join_key.alias("key"))
    lookup_df = facts_df.groupBy("key").agg(F.min("id").alias("first"))

    def measure_skew(joined_df: DataFrame) -> float:
        return largest_task_share(joined_df.where(F.col("id") >= F.col("first")))

    assert measure_skew(facts_df.join(lookup_df, "key")) > 1 / 3
    assert measure_skew(skew_join(facts_df, lookup_df, "key")) < 0.1


def test_single_key_cross_product_is_spread_across_partitions(spark, nothing_is_small):
    left_df = spark.range(600).select(
        (F.col("id") >= 0).cast("string").alias("key"), "id"
    )
    right_df = left_df.withColumnRenamed("id", "owner")
    assert (
        largest_task_share(generate_member_pairs(left_df, "key", "id", tile_rows=30))
        < 0.1
    )
    assert largest_task_share(tiled_join(left_df, right_df, "key", tile_rows=5)) < 0.15


@pytest.mark.parametrize("coalescing", ["true", "false"])
@pytest.mark.parametrize("sizes", [(1000, 20_000), (20_000, 1000)])
def test_tiled_join_balances_partitions_for_unequal_input_sizes(
    spark, nothing_is_small, settings, monkeypatch, sizes, coalescing
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    join_key = (F.col("id") >= 0).cast("string")
    left_df, right_df = (
        spark.range(n).select(join_key, "id").toDF("key", f"of_{n}") for n in sizes
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": coalescing}):
        assert largest_task_share(tiled_join(left_df, right_df, "key")) < 0.12


@pytest.mark.parametrize(
    "query, scans",
    [
        (trends.claim_count_trends, {"patents": 1}),
        (rankings.summary_report, {"patents": 1, "inventors": 3, "assignees": 3}),
        (reports.publish_json_report, {"patents": 1, "inventors": 3, "assignees": 3}),
        (panels.dashboard_refresh, {"patents": 1, "inventors": 3, "assignees": 3}),
        (panels.dashboard_key_metrics, {"patents": 1, "inventors": 2, "assignees": 2}),
    ],
)
def test_each_input_is_cleaned_once(
    spark, settings, monkeypatch, odd_dir, query, scans
):
    """Each input is scanned once for cleaning. Other scans read only its two link ID columns."""
    plans = []

    def with_plan_capture(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        "parquet": DataFrameWriter,
        "csv": DataFrameWriter,
        "collect": type(spark.range(0)),
    }
    for name, cls in actions.items():
        monkeypatch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        query(spark, odd_dir).collect()
    matches = re.findall(
        r"FileScan parquet \[(.*?)\].*/raw_(\w+)\.parquet", "\n".join(plans)
    )
    assert Counter(table for _, table in matches if table != "locations") == scans
    assert set(
        Counter(table for columns, table in matches if "line_no" in columns).values()
    ) == {1}


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    counts_df = spark.range(100).select(
        (F.col("id") % 2).alias("year"), "id", F.col("id") % 7
    )
    plan = get_executed_plan(
        top_n_per_group(counts_df.toDF("year", "id", "patent_count"), "year", "id")
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "query, scans",
    [
        (trends.yearly_trends, {"line_no,patent_id,patent_date"}),
        (
            tables.build_relationships,
            {"patent_id,inventor_id", "patent_id,assignee_id"},
        ),
        (
            rankings.top_countries,
            {
                "patent_id,inventor_id",
                "patent_id,assignee_id",
                "line_no,inventor_id,location_id",
                "line_no,location_id,disambig_country",
            },
        ),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, query, scans):
    plan = re.sub(r"#\d+L?", "", get_executed_plan(query(spark, odd_dir)))
    assert set(re.findall(r"FileScan parquet \[(.*?)\]", plan)) == scans


def test_file_name_filter_is_pushed_down_to_scan(spark, settings, odd_dir):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(deliveries.conform_patent_files(spark, odd_dir))
    assert "StringStartsWith(file_name,patent_)" in plan


@pytest.mark.parametrize(
    "query",
    [
        rankings.inventor_share,
        rankings.inventor_rank,
        distributions.top_five_vs_rest,
        distributions.inventor_count_histogram,
        distributions.company_count_density,
    ],
)
def test_totals_avoid_cross_joins_and_single_partition_name_shuffles(
    spark, odd_dir, query
):
    plan = get_executed_plan(query(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert not re.search(r"Exchange SinglePartition[^\n]*\n[^\n]*\bname#", plan)
