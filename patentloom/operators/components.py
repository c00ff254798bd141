"""Connected components over group memberships, without generating all member pairs."""

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.sources.scratch import materialize, materialize_counted

Batches = Iterator[pa.RecordBatch]


def connected_components(
    memberships: DataFrame, group_col: str, member_col: str, batches_at_once: int = 200
) -> DataFrame:
    """Return (member, label) for each member that shares a group.

    The label is one of the component's members.

    Each group is converted to a star centred on its minimum member, which preserves connectivity
    with one edge per member. The graph is then contracted (based on Łącki, Mirrokni and
    Włodarczyk, 2018). In each pass, nodes get new random priorities, each task finds the components
    of its local edges, and each node merges into the lowest-priority node that any task connects
    it to. This covers at least its neighbours, so each pass removes a constant fraction of the
    nodes, and even a long chain needs only a logarithmic number of progressively smaller passes.
    """
    centres = memberships.groupBy(group_col).agg(F.min(member_col).alias("one"))
    star_edges = skew_join(memberships, centres, group_col).select(
        "one", F.col(member_col).alias("other")
    )
    edges = materialize(_simplify_edges(star_edges))

    merges = []
    for seed in count():
        merges.append(materialize(_find_merge_targets(edges, seed, batches_at_once)))
        edges, edge_count = materialize_counted(_contract_edges(edges, merges[-1]))
        if not edge_count:
            break

    roots = merges.pop()
    for merge_targets in reversed(merges):
        resolved = skew_join(
            merge_targets, roots.toDF("target", "root"), "target", "left"
        )
        roots = resolved.select("node", F.coalesce("root", "target"))
    return materialize(roots.toDF(member_col, "label"))


def assign_group_ids(
    all_members: DataFrame, labels: DataFrame, member_col: str, prefix: str
) -> DataFrame:
    """Group members by label and return (member, <prefix>_id, <prefix>_size).

    A group's ID is its minimum member. Unlabelled members of `all_members` form singleton groups.
    """
    groups = labels.groupBy("label").agg(
        F.min(member_col).alias("least"), F.count("*").alias("size")
    )
    return all_members.join(
        skew_join(labels, groups, "label"), member_col, "left"
    ).select(
        member_col,
        F.coalesce("least", member_col).alias(f"{prefix}_id"),
        F.coalesce("size", F.lit(1)).alias(f"{prefix}_size"),
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(F.col("one") != F.col("other"))
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return non_loop_edges.select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    """Return (node, target), mapping each edge endpoint to the node it merges into."""
    priorities = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_priority")
        for endpoint in edges.columns
    ]
    candidates = edges.select("*", *priorities).mapInArrow(
        _make_local_roots_udf(batches_at_once),
        "node string, target string, priority long",
    )
    best_candidate = F.min(F.struct("priority", "target"))
    return candidates.groupBy("node").agg(best_candidate["target"].alias("target"))


def _make_local_roots_udf(batches_at_once: int) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` UDF that emits each node's local root per bounded chunk of edges.

    The UDF is a closure, so this package does not need to be installed on executors.
    """

    def find_component_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
        parent = np.arange(node_count)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return parent

    def emit_local_roots(batches: Batches) -> Batches:
        while chunk := list(islice(batches, batches_at_once)):
            src, dst, *priorities = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[endpoints.indices] = np.concatenate(priorities)
            order = np.argsort(priority)
            ranks = np.argsort(order)[endpoints.indices].reshape(2, -1)
            roots = order[find_component_roots(ranks, len(order))]
            columns = [
                endpoints.dictionary.take(order),
                endpoints.dictionary.take(roots),
                priority[roots],
            ]
            yield pa.record_batch(columns, ["node", "target", "priority"])

    return emit_local_roots


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        joined = skew_join(edges, targets.toDF(endpoint, "target"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _simplify_edges(edges)
