"""Test that a micro-batch of links is compared with the stored links in a single shuffle."""

from patentloom.operators.joins import tiled_join
from patentloom.streaming.records import LiveRelationships
from tests.comparison import assert_same_rows
from tests.samples import create_df
from tests.test_streaming import replay


def test_link_shuffle_is_bounded(spark, tmp_path, measured):
    inventor_rows = [(f"P{i % 1000}", f"i{i}") for i in range(3000)]
    assignee_rows = [(f"P{i}", "c1") for i in range(1000)]
    stream_inputs = {"raw_inventors": inventor_rows, "raw_assignees": assignee_rows}
    with measured() as metrics:
        result = replay(spark, tmp_path, LiveRelationships, stream_inputs)
    assert_same_rows(result, [(*row, "c1") for row in inventor_rows])
    assert metrics.shuffled_rows < 8 * len(inventor_rows + assignee_rows)


def test_tiled_join_drops_unmatched_hot_key(spark):
    inventor_rows = [("lonely", str(i)) for i in range(20)] + [("P1", "i1")] * 2
    inventors = create_df(spark, inventor_rows, "key string, inventor string")
    companies = create_df(spark, [("P1", "c1")], "key string, company string")
    assert_same_rows(
        tiled_join(inventors, companies, "key", tile_rows=2), [("P1", "i1", "c1")]
    )
