"""Test that each breadth-first search step shuffles the frontier rather than the whole graph."""

from patentloom.operators.traversal import compute_hop_distances
from tests.comparison import assert_same_rows
from tests.samples import create_df
from tests.test_network import MEMBERSHIP_SCHEMA


def test_memberships_are_not_shuffled_for_every_hop(spark, measured):
    chain = [(f"link{step}", f"c{step + end}") for step in range(4) for end in (0, 1)]
    memberships = chain + [(f"pair{i // 2}", f"far{i}") for i in range(3000)]
    source = create_df(spark, [("c0",)], "id string")
    with measured() as metrics:
        hops = compute_hop_distances(
            source,
            create_df(spark, memberships, MEMBERSHIP_SCHEMA),
            "team",
            "id",
            broadcast_rows=0,
        )
    assert_same_rows(hops, [(f"c{step}", step) for step in range(5)])
    assert metrics.shuffled_rows < 3 * len(memberships)
