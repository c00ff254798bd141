"""Test that PageRank does not reshuffle its block-partitioned edges on each iteration."""

import pytest

from patentloom.operators.pagerank import pagerank
from tests.samples import create_df
from tests.test_network import (
    MEMBERSHIP_SCHEMA,
    assert_solves_pagerank,
    build_sample_memberships,
)


def test_iterations_do_not_shuffle_per_edge_or_member(spark, measured):
    with measured() as metrics:
        scores = pagerank(
            create_df(spark, build_sample_memberships(), MEMBERSHIP_SCHEMA),
            "team",
            "id",
        )
    assert_solves_pagerank(scores, build_sample_memberships())
    assert metrics.shuffled_rows < 20 * len(build_sample_memberships())


@pytest.mark.parametrize("large_group", [9, 256])
def test_multiple_blocks_and_duplicate_memberships_do_not_change_scores(
    spark, large_group
):
    memberships = create_df(
        spark,
        build_sample_memberships() + build_sample_memberships()[:50],
        MEMBERSHIP_SCHEMA,
    )
    scores = pagerank(
        memberships, "team", "id", large_group=large_group, block_routes=200
    )
    assert_solves_pagerank(scores, build_sample_memberships())
