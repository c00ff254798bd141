"""PageRank among members that share groups, with a proven bound on every score's error."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.ratios import integer_divide
from patentloom.operators.joins import find_oversized_groups, skew_join
from patentloom.operators.pairs import generate_member_pairs
from patentloom.operators.partitions import Partitioner
from patentloom.operators.sparse import SparseBlockMatrix, BlockUpdate, Vectors
from patentloom.sources.scratch import materialize, materialize_measured, release

# Number of iterations that run as one query between convergence checks.
STEPS_PER_CHECK = 4

# Each block consists of many short ranges of consecutive node ids, which balances block sizes.
_ROUTES_PER_NODE_OF_A_RUN = 1000


@dataclass(frozen=True)
class _TransitionEdges:
    """Weighted edges for one iteration. Member ids are non-negative and relay ids are negative.

    Attributes:
        direct: (node, to, weight). Duplicate edges are allowed and count once. If there are relay
            nodes, every member with a neighbor has a self-loop.
        relayed: (node, to, weight). A relay node sums its incoming contributions and forwards the
            total. None if there are no large groups.
    """

    direct: DataFrame
    relayed: DataFrame | None = None


def pagerank(
    memberships: DataFrame,
    group: str,
    member: str,
    *,
    damping: float = 0.85,
    tolerance: float = 0.009,
    large_group: int = 256,
    block_routes: int = 700_000,
) -> DataFrame:
    """Return (member, partners, score) for every member with at least one neighbor.

    Two members are neighbors if they share a group, and `partners` is a member's degree. Duplicate
    memberships are allowed. A score is (1 - damping) plus damping times the sum of the neighbors'
    scores, each divided by that neighbor's degree. The equations are solved by Chebyshev iteration,
    which gains a digit of accuracy in under a third of the steps of power iteration, until every
    score's relative error is at most `tolerance`.

    Edges are cached in blocks of about `block_routes` edges that tend to co-locate neighbors. An
    iteration shuffles only arrays: the scores and each block's summed contributions per node.
    """
    node_ids = materialize(_assign_node_ids(memberships, group, member))
    indexed = skew_join(memberships, node_ids, member).select(group, "node")
    group_nodes = materialize(
        indexed.repartition(group).distinct().sortWithinPartitions(group)
    )
    edges = _build_transition_edges(group_nodes, group, large_group)
    edge_dfs = [df for df in (edges.direct, edges.relayed) if df is not None]
    edge_count = max(df.count() for df in edge_dfs)

    def get_block_id(node: str) -> Column:
        range_id = integer_divide(
            F.col(node), F.lit(block_routes // _ROUTES_PER_NODE_OF_A_RUN + 1)
        )
        return F.pmod(F.xxhash64(range_id), edge_count // block_routes + 1).cast("int")

    with Partitioner(memberships.sparkSession, edge_count) as partitioner:
        direct, *relayed = [
            SparseBlockMatrix(df, get_block_id, partitioner) for df in edge_dfs
        ]

        def propagate(contribs: DataFrame, update: BlockUpdate) -> DataFrame:
            contribs = direct.multiply(contribs, update)
            for matrix in relayed:
                contribs = matrix.multiply(
                    contribs, lambda received, state: (received, state)
                )
            return contribs

        # Compute degrees: when every node sends 1, each member receives its number of neighbors.
        contribs = propagate(
            direct.zero(), lambda received, _: (np.ones(len(received)), {})
        )
        contribs = propagate(
            contribs, lambda degrees, _: (1 / degrees, {"partners": degrees})
        )

        weights = _chebyshev_weights(damping)
        base_error = tolerance * 0.8
        error = float("inf")
        while error > tolerance:
            previous_contribs = contribs
            for weight in islice(weights, STEPS_PER_CHECK):
                contribs = propagate(
                    contribs, _make_score_update(damping, weight, base_error)
                )
            contribs, error = materialize_measured(
                contribs, _previous_error_bound(base_error)
            )
            release(previous_contribs)
        scores = materialize(direct.unpack(contribs, "partners", "older"))

    return node_ids.join(scores, "node").select(
        member, F.col("partners").cast("long"), F.col("older").alias("score")
    )


def _assign_node_ids(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Return (member, node), with ids ordered by the MinHash of each member and its neighbors.

    The more neighbors two members have in common, the more likely they are to share this hash.
    """
    group_hashes = memberships.groupBy(group).agg(F.min(F.hash(member)).alias("least"))
    min_hashes = (
        skew_join(memberships, group_hashes, group)
        .groupBy(member)
        .agg(F.min("least").alias("least"))
    )
    sorted_members = min_hashes.orderBy("least", member)
    return sorted_members.select(member, F.monotonically_increasing_id().alias("node"))


def _make_score_update(damping: float, weight: float, base_error: float) -> BlockUpdate:
    """Build the block update for one Chebyshev iteration.

    Scores are initialized to 1. The new state includes the inputs of `_previous_error_bound`.
    """

    def update_scores(
        received: np.ndarray, state: Vectors
    ) -> tuple[np.ndarray, Vectors]:
        degrees = state["partners"]
        ones = np.ones(len(received))
        scores = state.get("score", ones)
        previous_scores = state.get("older", ones)
        power_iterate = (1 - damping) + damping * received
        new_scores = weight * power_iterate + (1 - weight) * previous_scores
        slopes = (np.abs(power_iterate - scores) / (1 - damping) - base_error) / degrees
        return new_scores / degrees, {
            "partners": degrees,
            "score": new_scores,
            "older": scores,
            "slope": slopes.max(keepdims=True),
            "partners_per_score": (degrees / np.abs(scores)).max(keepdims=True),
        }

    return update_scores


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _previous_error_bound(base_error: float) -> Column:
    """Return an upper bound on the relative error of the last iteration's input scores.

    A non-negative matrix maps residuals to errors. It maps the constant (1 - damping) to the true
    scores, and (1 - damping) * degree to degree. So residuals within
    (1 - damping) * (base_error + slope * degree) imply errors within
    base_error * score + slope * degree.
    """

    def vector_max(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.array_max("amounts")))

    excess = F.greatest(vector_max("slope"), F.lit(0.0)) * vector_max(
        "partners_per_score"
    )
    return F.when(excess < 1, (base_error + excess) / (1 - excess)).otherwise(excess)


def _build_transition_edges(
    memberships: DataFrame, group: str, large_group: int
) -> _TransitionEdges:
    """Build pairwise edges for small groups, and connect each large group through a relay node.

    Neighbors count once however many groups they share. So a pair that also shares a large group
    has no direct edge, and contributions duplicated across several relays are subtracted using
    `_compute_overlap_corrections`.
    """
    oversized, oversized_count = find_oversized_groups(memberships, group, large_group)
    pairs = generate_member_pairs(
        skew_join(memberships, oversized, group, "left_anti"), group, "node"
    ).drop(group)
    if not oversized_count:
        symmetric = pairs.selectExpr(
            "stack(2, low, high, high, low) AS (node, to)", "1 AS weight"
        )
        return _TransitionEdges(symmetric)

    large_group_members = skew_join(memberships, oversized, group, "left_semi")
    relays = materialize(
        large_group_members.select("node", _relay_node_id(F.xxhash64(group)))
    )
    candidates = skew_join(pairs, relays.toDF("low", "relay"), "low")
    relayed = skew_join(
        candidates, relays.toDF("high", "relay"), ["high", "relay"], "left_semi"
    )
    class_relays, corrections = _compute_overlap_corrections(relays)
    # A member receives its own contribution once, which a self-loop of weight -1 cancels out.
    direct = materialize(
        _symmetrize_with_self_loops(pairs.subtract(relayed.select("low", "high")))
        .union(relays.union(class_relays).withColumn("weight", F.lit(1)))
        .union(relays.select("node", F.col("node").alias("to"), F.lit(-1)).distinct())
        .groupBy("node", "to")
        .agg(F.sum("weight").alias("weight"))
    )
    self_loops = direct.where(F.col("node") == F.col("to")).select("node", "to")
    forward_edges = self_loops.union(relays.select("relay", "node")).withColumn(
        "weight", F.lit(1)
    )
    correction_edges = skew_join(class_relays, corrections, "relay").select(
        "other", "node", -F.col("extra")
    )
    return _TransitionEdges(direct, materialize(forward_edges.union(correction_edges)))


def _relay_node_id(fingerprint: Column) -> Column:
    return F.bitwise_not(F.shiftrightunsigned(fingerprint, 1)).alias("relay")


def _compute_overlap_corrections(relays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return equivalence classes as (node, relay) and their overcounts as (relay, other, extra).

    A class contains all members of the same set of two or more large groups, and has its own relay
    node. `extra` is the number of groups that two classes share beyond the first. Classes are
    matched on a shared pair of groups, which skips those that share only one group, unless pairing
    classes within each group is measured to be cheaper.
    """
    fingerprint = _relay_node_id(F.bit_xor(F.xxhash64("relay")))
    signatures = relays.groupBy("node").agg(
        fingerprint, (F.count("*") - 1).alias("extra")
    )
    class_relays = materialize(signatures.where(F.col("extra") > 0))
    joined = skew_join(relays.toDF("node", "group"), class_relays, "node")
    memberships = materialize(joined.select("group", "relay").distinct())

    def estimate_pair_count(column: str) -> float:
        return (
            memberships.groupBy(column)
            .count()
            .agg(F.sum(F.col("count") ** 2))
            .first()[0]
            or 0
        )

    blocking_keys = memberships
    extra = F.col("count") - 1
    if estimate_pair_count("relay") < estimate_pair_count("group"):
        group_pairs = generate_member_pairs(memberships, "relay", "group")
        blocking_keys = group_pairs.select(
            F.xxhash64("low", "high").alias("group"), "relay"
        )
        extra = ((F.sqrt(8 * F.col("count") + 1) - 1) / 2).cast("bigint")
    overlaps = (
        generate_member_pairs(blocking_keys, "group", "relay")
        .groupBy("low", "high")
        .count()
    )
    intra_class = class_relays.select(
        "relay", F.col("relay").alias("other"), "extra"
    ).distinct()
    inter_class = overlaps.select("low", "high", extra).union(
        overlaps.select("high", "low", extra)
    )
    return class_relays.drop("extra"), intra_class.union(inter_class)


def _symmetrize_with_self_loops(pairs: DataFrame) -> DataFrame:
    endpoints = F.array("low", "high")
    edges = pairs.withColumn("node", F.explode(endpoints)).withColumn(
        "to", F.explode(endpoints)
    )
    weight = (F.col("node") != F.col("to")).cast("int")
    return edges.select("node", "to").distinct().withColumn("weight", weight)
