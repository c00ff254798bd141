"""Test that no task buffers all links of the largest company when counting entities."""

from pyspark.sql import functions as F

from patentloom.model.base import TABLE_SCHEMAS, count_entities
from tests.comparison import assert_same_rows
from tests.samples import create_df


def test_task_memory_is_bounded_for_skewed_company(spark, measured):
    id_columns = [
        F.floor(F.col("id") / 1000),
        F.col("id") % 1000,
        F.floor(F.col("id") / 999_000),
    ]
    links = spark.range(1_000_000).select(
        [column.cast("string") for column in id_columns]
    )
    links = links.toDF("patent_id", "inventor_id", "company_id")
    # All names are synthetic.
    inventor_rows = [(str(i), "Bo Kim", "SE") for i in range(1000)]
    inventors = create_df(spark, inventor_rows, TABLE_SCHEMAS["inventors"])
    companies = create_df(
        spark, [("0", "Acme"), ("1", "Birch")], TABLE_SCHEMAS["companies"]
    )
    expected = [("inventor", "Bo Kim", 1000), ("country", "SE", 1000)]
    expected += [("company", "Acme", 999), ("company", "Birch", 1)]
    with measured() as metrics:
        assert_same_rows(count_entities(links, inventors, links, companies), expected)
    assert metrics.task_megabytes < 20
