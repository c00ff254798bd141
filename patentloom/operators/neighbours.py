"""Approximate cosine nearest neighbours of sparse, non-negative vectors, with measured recall."""

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.operators.frames import union_by_name
from patentloom.operators.joins import skew_join
from patentloom.operators.ordering import OrderedRows
from patentloom.sources.scratch import materialize, release

# Number of probe items whose exact neighbours are found by brute force to estimate recall.
RECALL_SAMPLE_SIZE = 256

# Keep this multiple of `k` candidates per item, since near misses lead to better neighbours.
_POOL_FACTOR = 3

_VECTOR_COLUMNS = ("item", "features", "weights")
_CANDIDATE_SCHEMA = "is_probe boolean, item string, neighbour string, similarity double"


def find_nearest_neighbours(
    entries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    tile_rows: int = 1024,
    coverage: float = 0.7,
) -> DataFrame:
    """Return (item, neighbour, similarity) for up to `k` neighbours per item.

    `entries` is (item, feature, weight), with one row per item and feature. The search is
    approximate, but the returned similarities are exact.

    Two vectors are similar only if they share high-weight features. Each item is therefore indexed
    under its top features until they account for `coverage` of its squared norm, and each posting
    list is sorted by the items' other top features. The sorted index is split into tiles,
    regardless of how many items share a feature, and each tile is compared with the next.

    While the recall measured on the probes is below `recall`, further passes alternate between
    bucketing by shared neighbours and by randomly sampled features. Each pass is linear in the
    number of items, and the number of passes is unbounded.

    Items with the same unit vector are deduplicated before the search, so duplicates neither fill
    tiles nor displace other neighbours. The minimum item represents each set of duplicates, and
    its results are expanded to all of them.
    """
    full_index = materialize(_build_inverted_index(entries, coverage))
    duplicate_groups = materialize(_group_duplicate_vectors(_vectors(full_index)))
    representatives = duplicate_groups.where(F.col("item") == F.col("leader")).select(
        "item"
    )
    deduplicated_index = materialize(
        skew_join(full_index, representatives, "item", "left_semi")
    )
    neighbours = _search_neighbours(deduplicated_index, k, recall, tile_rows)
    release(full_index, deduplicated_index)
    return _expand_to_duplicates(neighbours, duplicate_groups, k)


def _vectors(listed: DataFrame) -> DataFrame:
    return listed.where(F.col("anchor") == F.col("features")[0]).select(
        *_VECTOR_COLUMNS
    )


def _group_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return (item, leader), where `leader` is the minimum item with an identical vector."""
    digest = F.sha2(F.to_json(F.struct("features", "weights")), 256)
    hashed = vectors.select("item", digest.alias("digest"))
    representatives = hashed.groupBy("digest").agg(F.min("item").alias("leader"))
    return skew_join(hashed, representatives, "digest").select("item", "leader")


def _expand_to_duplicates(
    neighbours: DataFrame, duplicate_groups: DataFrame, k: int
) -> DataFrame:
    """Expand the neighbours of representatives to all items, ranking duplicates first.

    A representative's `k` + 1 nearest items, including its own duplicates, contain the `k` nearest
    neighbours of each of those duplicates.
    """
    closest_first = F.desc("similarity"), "neighbour"
    top_members = _top_n_per_group(duplicate_groups, "leader", ["item"], k + 1).toDF(
        "neighbour", "near_leader"
    )
    same_group = top_members.select(
        F.col("near_leader").alias("leader"), "neighbour", F.lit(1.0)
    )
    cross_group = skew_join(
        neighbours.toDF("leader", "near_leader", "similarity"),
        top_members,
        "near_leader",
    )
    group_candidates = cross_group.select("leader", "neighbour", "similarity").union(
        same_group
    )
    item_candidates = skew_join(
        duplicate_groups,
        _top_n_per_group(group_candidates, "leader", closest_first, k + 1),
        "leader",
    )
    non_self_pairs = item_candidates.where(F.col("item") != F.col("neighbour")).drop(
        "leader"
    )
    return _top_n_per_group(non_self_pairs, "item", closest_first, k)


def _top_n_per_group(rows: DataFrame, group: str, order: Sequence, n: int) -> DataFrame:
    """Return the first `n` rows per group. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= n).drop("place")


def _search_neighbours(
    listed: DataFrame, k: int, recall: float, tile_rows: int
) -> DataFrame:
    """Return (item, neighbour, similarity) for the items in the inverted index `listed`."""
    vectors = _vectors(listed)
    probes = vectors.orderBy(F.xxhash64("item")).limit(RECALL_SAMPLE_SIZE).toArrow()
    pool_size = _POOL_FACTOR * k
    is_top_k = F.col("rank") <= k
    candidates = _select_top_k(
        _meet(listed, ["anchor", "companions", "item"], tile_rows, pool_size, probes),
        pool_size,
    )
    for attempt in count():
        if _estimate_recall(candidates.where(is_top_k)) >= recall:
            break
        bucketed = (
            _bucket_by_sampled_features(vectors, attempt)
            if attempt % 2
            else _bucket_by_shared_neighbour(vectors, candidates)
        )
        order = ["anchor", F.xxhash64("item", F.lit(attempt))]
        new_candidates = _meet(
            bucketed, order, tile_rows, pool_size, probes.slice(0, 0)
        )
        superseded = candidates
        candidates = _select_top_k(
            union_by_name([candidates, new_candidates]), pool_size
        )
        release(superseded)
    return candidates.where(is_top_k & ~F.col("is_probe")).drop("is_probe", "rank")


def _bucket_by_shared_neighbour(vectors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Put each item's current neighbours and reverse neighbours in the same bucket."""
    edges = candidates.where(~F.col("is_probe"))
    symmetric_edges = (
        edges.select("item", "neighbour")
        .union(edges.select("neighbour", "item"))
        .distinct()
    )
    return skew_join(symmetric_edges.toDF("item", "anchor"), vectors, "item")


def _bucket_by_sampled_features(vectors: DataFrame, seed: int) -> DataFrame:
    """Bucket each item by one to three features, sampled by weight with hashes shared by all items.

    Any two items with a common feature can share a bucket, so the search can reach any recall.
    """
    hashes = F.transform(
        "features", lambda feature: F.pmod(F.xxhash64(feature, F.lit(seed)), 2**30) + 1
    )
    sampling_keys = F.zip_with(
        hashes,
        "weights",
        lambda hash_value, weight: -F.log(hash_value / 2**30) / weight**2,
    )
    ranked_features = F.sort_array(
        F.arrays_zip(sampling_keys.alias("delay"), "features")
    )["features"]
    return vectors.withColumn("anchor", F.slice(ranked_features, 1, 3 - seed // 2 % 3))


def _build_inverted_index(entries: DataFrame, coverage: float) -> DataFrame:
    """Return a row per item and anchor feature, with the unit vector in descending weight order."""
    weight_window = Window.partitionBy("item").orderBy(F.desc("weight"), "feature")
    full_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(full_window))
    unit_weight = F.col("unit")
    return (
        entries.withColumn("unit", F.col("weight") / norm)
        .select(
            "item",
            F.col("feature").alias("anchor"),
            F.collect_list("feature").over(full_window).alias("features"),
            F.collect_list(unit_weight).over(full_window).alias("weights"),
            (F.sum(unit_weight**2).over(weight_window) - unit_weight**2).alias(
                "covered"
            ),
        )
        .where(F.col("covered") < coverage)
        .withColumn(
            "companions", F.slice(F.array_remove("features", F.col("anchor")), 1, 4)
        )
    )


def _meet(
    listed: DataFrame, order: list, tile_rows: int, k: int, probes: pa.Table
) -> DataFrame:
    """Split sorted rows into tiles and compare each with itself, the next tile and the probes."""
    numbered = (
        OrderedRows.of(listed, order).annotate(running_sum={"position": F.lit(1)}).rows
    )
    tile_id = F.floor((F.col("position") - 1) / tile_rows)
    return (
        numbered.select(
            *_VECTOR_COLUMNS,
            F.explode(F.array(tile_id, tile_id - 1)).alias("lower_tile"),
        )
        .where(F.col("lower_tile") >= 0)
        .groupBy("lower_tile")
        .applyInArrow(_make_tile_top_k_udf(k, probes), _CANDIDATE_SCHEMA)
    )


def _make_tile_top_k_udf(k: int, probes: pa.Table) -> Callable[[pa.Table], pa.Table]:
    """Build an `applyInArrow` UDF that finds the top `k` neighbours within a pair of tiles.

    The UDF is a closure, so this package does not need to be installed on executors.
    """

    def find_top_k(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.take(
            np.unique(tile_pair["item"].to_numpy(), return_index=True)[1]
        )
        queries = pa.concat_tables(
            [tile_pair.select(probes.column_names).cast(probes.schema), probes]
        )
        items, features, weights = (
            column.combine_chunks() for column in queries.columns
        )
        dimensions = features.flatten().dictionary_encode()
        vectors = np.zeros((len(items), len(dimensions.dictionary)))
        vectors[features.value_parent_indices(), dimensions.indices] = weights.flatten()

        similarity = vectors @ vectors[: tile_pair.num_rows].T
        item_codes = items.dictionary_encode().indices.to_numpy()
        similarity[item_codes[:, None] == item_codes[: tile_pair.num_rows]] = 0
        nearest = np.argpartition(-similarity, min(k, tile_pair.num_rows) - 1, axis=1)[
            :, :k
        ]
        query_idx, top_k_idx = np.nonzero(
            np.take_along_axis(similarity, nearest, axis=1)
        )
        neighbour_idx = nearest[query_idx, top_k_idx]
        return pa.table(
            {
                "is_probe": query_idx >= tile_pair.num_rows,
                "item": items.take(query_idx),
                "neighbour": items.take(neighbour_idx),
                "similarity": np.minimum(similarity[query_idx, neighbour_idx], 1.0),
            }
        )

    return find_top_k


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("is_probe", "item", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    query_window = Window.partitionBy("is_probe", "item")
    rank_window = query_window.orderBy(F.desc("similarity"), "neighbour")
    ranked = deduplicated.withColumn("rank", F.row_number().over(rank_window))
    return materialize(ranked.where(F.col("rank") <= k))


def _estimate_recall(neighbours: DataFrame) -> float:
    """Estimate recall against the probes' exact neighbours, counting equally close ones as hits."""
    is_probe = F.col("is_probe")
    ground_truth = neighbours.where(is_probe)
    thresholds = ground_truth.groupBy("item").agg(
        (F.min("similarity") - 1e-12).alias("bar")
    )
    hits = (
        neighbours.where(~is_probe)
        .join(F.broadcast(thresholds), "item")
        .where("similarity >= bar")
    )
    expected_count = ground_truth.count()
    return hits.count() / expected_count if expected_count else 1.0
