"""Tests for the skew-resistant operators against brute force.

Tiles and slices are kept small so that the test data spans several of them.
"""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patentloom.operators import neighbours
from patentloom.operators.dedup import keep_first_per_key, keep_last_per_key
from patentloom.operators.joins import skew_join, tiled_join
from patentloom.operators.neighbours import find_nearest_neighbours
from patentloom.operators.ordering import OrderedRows, head
from patentloom.operators.pairs import generate_member_pairs
from patentloom.operators.ranking import top_n_with_position, with_rank_and_total
from patentloom.operators.spelling import find_one_edit_pairs
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_skewed_memberships(seed: int, rows: int = 120) -> list[tuple[str, str]]:
    """Return distinct (group, member) pairs, with about a third of them in one hot group."""
    rng = random.Random(seed)
    groups = ["hot"] * 10 + [f"g{i}" for i in range(20)]
    return sorted({(rng.choice(groups), f"m{rng.randrange(60)}") for _ in range(rows)})


def test_deduplication_keeps_entire_first_or_last_row(spark):
    rows = [
        ("a", 2, "x", "y"),
        ("a", 1, None, "z"),
        ("b", 5, "w", None),
        (None, 0, "v", "v"),
    ]
    df = create_df(
        spark, rows, "id string, line_no long, one string, other string"
    ).repartition(3)
    assert_same_rows(keep_first_per_key(df, "id"), [rows[1], rows[2]])
    assert_same_rows(keep_last_per_key(df, "id", "line_no"), [rows[0], rows[2]])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, how):
    keys = [("a", 1), ("a", 1), ("a", 2), ("A", 1), ("", 1), (None, 1), ("b", None)]
    left_df = create_df(spark, keys, "text string, number int")
    right_rows = [(*key, "found") for key in keys[1::2]]
    right_df = create_df(spark, right_rows, "text string, number long, value string")
    on = ["text", "number"]
    assert_same_rows(
        skew_join(left_df, right_df, on, how), left_df.join(right_df, on, how)
    )


def test_tiled_join_returns_all_matching_pairs(spark):
    left = generate_skewed_memberships(1)
    right = generate_skewed_memberships(2, rows=40)
    joined_df = tiled_join(
        create_df(spark, left, "key string, one string"),
        create_df(spark, right, "key string, other string"),
        "key",
        tile_rows=3,
    )
    assert_same_rows(
        joined_df, [(a, id_a, id_b) for a, id_a in left for b, id_b in right if a == b]
    )


@pytest.mark.parametrize("tile_rows", [1, 4, 1000])
def test_member_pairs_are_generated_once_per_group(spark, tile_rows):
    rows = generate_skewed_memberships(3)
    pairs_df = generate_member_pairs(
        create_df(spark, rows, "team string, id string"), "team", "id", tile_rows
    )
    expected = [
        (a, id_a, id_b)
        for a, id_a in rows
        for b, id_b in rows
        if a == b and id_a < id_b
    ]
    assert_same_rows(pairs_df, expected)


def test_top_n_breaks_ties_by_label_in_descending_byte_order(spark):
    counts = [
        ("Zed", 2),
        ("\U0001d400", 2),
        ("\uff21", 2),
        ("ann", 2),
        ("", 3),
        ("Last", 1),
    ]
    top_df = top_n_with_position(
        create_df(spark, counts, "name string, patent_count long"), "name", 4
    )
    assert collect_rows(top_df) == [
        (1, "", 3),
        (2, "\U0001d400", 2),
        (3, "\uff21", 2),
        (4, "ann", 2),
    ]


def test_frequency_table_ranks_match_window_ranks(spark):
    rows = [
        (group, member, int(member[1:]) % 7)
        for group, member in generate_skewed_memberships(4)
    ]
    counts_df = create_df(spark, rows, "kind string, label string, patent_count long")
    window = Window.partitionBy("kind")
    expected_df = counts_df.select(
        "*",
        F.rank().over(window.orderBy(F.desc("patent_count"))),
        F.sum("patent_count").over(window),
    )
    assert_same_rows(with_rank_and_total(counts_df, ["kind"]), expected_df)


@pytest.mark.parametrize("group", [[], ["team"]])
def test_sliced_windows_match_native_windows(spark, group):
    rng = random.Random(5)
    rows = [
        (
            None if team == "g1" else team,
            step,
            rng.choice([None, "x", "y"]),
            rng.randrange(9),
        )
        for step, (team, _) in enumerate(generate_skewed_memberships(5))
    ]
    events_df = create_df(
        spark, rows, "team string, step int, state string, amount long"
    )
    # The filter empties whole slices, so the later lead and running sum must carry across them.
    predicate = ~F.col("step").between(75, 100) & (F.col("amount") > 1)
    sparse_col = F.when(F.col("step") % 17 == 0, F.col("step"))
    ordered = OrderedRows.of(events_df, [F.desc("step")], group)
    actual = (
        ordered.annotate(previous={"before": F.col("state")})
        .where(predicate)
        .annotate(
            following={"after": F.col("state")}, running_sum={"sum": F.col("amount")}
        )
        .annotate(latest={"last_rare": sparse_col})
    )
    window = Window.partitionBy(*group).orderBy(F.desc("step"))
    expected_df = (
        events_df.withColumn("before", F.lag("state").over(window))
        .where(predicate)
        .select("*", F.lead("state").over(window), F.sum("amount").over(window))
        .withColumn("last_rare", F.last(sparse_col, ignorenulls=True).over(window))
    )
    assert_same_rows(actual.rows, expected_df)
    assert ordered.sliced.where("team = 'hot'").select("_slice").distinct().count() > 1


@pytest.mark.parametrize("n", [1, 37, 500])
def test_head_returns_first_n_lines_with_positions(spark, n):
    lines = random.Random(6).sample(range(-50, 900), 200)
    df = create_df(spark, [(line,) for line in lines], "line_no long")
    expected = [(line, position) for position, line in enumerate(sorted(lines)[:n], 1)]
    assert_same_rows(head(df, n, block_bits=4), expected)


def is_one_edit_apart(shorter: str, longer: str) -> bool:
    shorter, longer = sorted([shorter, longer], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "ab\U0001d400"
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    texts += ["x" * 400, "x" * 399 + "y", "x" * 401, "x" * 398 + "yy"]
    entries = [(text, f"id{i}") for i, text in enumerate(sorted(texts))]
    expected = [
        (a, b, id_a, id_b)
        for (a, id_a), (b, id_b) in itertools.combinations(entries, 2)
        if is_one_edit_apart(a, b)
    ]
    pairs_df = find_one_edit_pairs(
        create_df(spark, entries, "text string, id string"), "text", "id"
    )
    assert_same_rows(pairs_df, expected)


def test_neighbour_search_expands_until_target_recall_is_met(spark):
    weights = np.random.default_rng(7).poisson(0.7, (150, 12))
    weights[:50] = weights[0]
    weights[-1] = 0
    weights = np.column_stack([weights, np.arange(150) == 149])
    entries = [
        (str(item), f"f{dim}", weights[item, dim]) for item, dim in np.argwhere(weights)
    ]
    neighbours_df = find_nearest_neighbours(
        create_df(spark, entries, "item string, feature string, weight long"),
        3,
        recall=1,
        tile_rows=16,
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    exact_top_k = np.sort(unit_vectors @ unit_vectors.T * (1 - np.eye(150)))[:, -3:]
    expected = [
        (str(item), float(cosine))
        for item in range(149)
        for cosine in exact_top_k[item]
    ]
    assert_same_rows(neighbours_df.orderBy("similarity").drop("neighbour"), expected)


def test_poorly_separated_vectors_need_only_two_linear_passes(spark, monkeypatch):
    weights = np.random.default_rng(8).poisson(0.6, (1500, 16))
    entries = [
        (str(item), f"f{dim}", weights[item, dim]) for item, dim in np.argwhere(weights)
    ]
    row_counts, original_search = [], neighbours._meet

    def search_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_search(candidates_df, *args)

    monkeypatch.setattr(neighbours, "_meet", search_spy)
    features_df = create_df(spark, entries, "item string, feature string, weight long")
    find_nearest_neighbours(features_df, 5, recall=0.9, tile_rows=16)
    assert len(row_counts) == 2 and max(row_counts) <= 30 * len(weights)


def test_neighbour_search_deduplicates_identical_unit_vectors(spark, monkeypatch):
    duplicates = [f"twin{i:03}" for i in range(300)]
    entries = [(item, "a", 1 + i % 3) for i, item in enumerate(duplicates)]
    entries += [
        ("near", "a", 4),
        ("near", "b", 3),
        ("pair1", "b", 1),
        ("pair2", "b", 5),
    ]
    searched_items = set()
    original_search = neighbours._meet

    def search_spy(candidates_df, *args):
        searched_items.update(row.item for row in candidates_df.collect())
        return original_search(candidates_df, *args)

    monkeypatch.setattr(neighbours, "_meet", search_spy)
    neighbours_df = find_nearest_neighbours(
        create_df(spark, entries, "item string, feature string, weight long"), 2
    )
    expected = [
        (item, dup, 1.0)
        for item in duplicates
        for dup in sorted({*duplicates[:3]} - {item})[:2]
    ]
    expected += [("near", dup, 0.8) for dup in duplicates[:2]]
    expected += [("pair1", "pair2", 1.0), ("pair1", "near", 0.6)]
    expected += [("pair2", "pair1", 1.0), ("pair2", "near", 0.6)]
    assert_same_rows(neighbours_df, expected)
    assert searched_items == {"twin000", "near", "pair1"}
