"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from patentloom.llm import near_duplicates, queries
from patentloom.llm.minhash import MinHash
from patentloom.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from patentloom.llm.stars import find_connected_components
from patentloom.operators import joins
from tests.comparison import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, generate_text


def shingles(text: str, shingle_size: int) -> set[str]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def find_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_component_roots(texts, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(1, rng.getrandbits(32))
    return " ".join(words)


def test_near_duplicates_query_matches_brute_force(spark, data_dir, generated):
    texts = {row["doc_id"]: row["text"] for row in generated("documents")}
    assert_same_rows(
        queries.near_duplicates(spark, data_dir), brute_force_clusters(texts, 2)
    )


def test_finds_all_groups_among_many_near_threshold_variants(
    table, monkeypatch, many_tasks
):
    """Each variant is too dissimilar to match the original and only matches its own edited copy."""
    monkeypatch.setattr(near_duplicates, "_PROBE_TILE", 1)
    monkeypatch.setattr(near_duplicates, "_FULL_TILE", 16)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    original = generate_text(100, seed=0)
    variants = [apply_random_edits(original, 6, rng) for _ in range(60)]
    corpus = [*variants, *(apply_random_edits(variant, 5, rng) for variant in variants)]
    corpus += [apply_random_edits(original, rng.randint(0, 8), rng) for _ in range(150)]
    texts = dict(enumerate(rng.sample(corpus, len(corpus))))
    groups_df = find_near_duplicate_groups(
        table("doc_id bigint, text string", texts.items()), MinHash(2)
    )
    expected = brute_force_clusters(texts, 2)
    assert 30 < sum(is_root for *_, is_root in expected) < 150
    assert_same_rows(groups_df.drop("n_rows"), expected)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(table):
    words = generate_text(14, seed=1).split()
    texts = {
        1: " ".join(words),
        2: " ".join(words[:12]).upper(),
        3: " ".join(words[3:]),
        4: "a b",
        5: " A\tB\n",
        6: "É b",
        7: "é b",
    }
    groups_df = find_near_duplicate_groups(
        table("doc_id bigint, text string", texts.items())
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        **{1: 1, 2: 1, 3: 3},
        **{4: 4, 5: 4, 6: 6, 7: 7},
    }


def test_deduplicates_edge_cases_to_one_complete_row_per_id(odd_documents):
    deduplicated_df = remove_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    rows = deduplicated_df.collect()
    assert sorted(row.doc_id for row in rows) == [-7, 1, 2, 3, 4, 5, 6, 2**62]
    assert {row[5:] for row in rows} == {CONFLICTING_COLUMN_NAMES}


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_connected_components_use_smallest_node_as_root(table, shape):
    rng = random.Random(2)
    nodes = rng.sample(range(-50, 500), 120)
    edges = list(zip(nodes, nodes[1:]))
    if shape == "random":
        edges = [tuple(rng.choices(nodes, k=2)) for _ in range(90)]
    roots_df = find_connected_components(
        table("a bigint, b bigint", [*edges, *edges[:5], (None, nodes[0])])
    )
    expected = find_component_roots(nodes, edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )
