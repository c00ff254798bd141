"""Tests for the ML models against held-out labels and brute force. All people are fictional."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patentloom.learning.competitors import approx_nearest_competitors
from patentloom.learning.identities import resolve_inventor_identities
from patentloom.learning.sections import predict_cpc_section
from patentloom.learning.segments import CPC_SECTIONS, cluster_companies
from patentloom.learning.topics import NO_TOPIC, title_topics
from tests.comparison import assert_same_rows, exact, collect_rows
from tests.samples import write_tables


def build_company_matrix(
    folder: str, cpc_level: str, having: str = "true"
) -> pd.DataFrame:
    counts = exact(
        folder,
        f"""WITH codes AS (
                SELECT * FROM company_links JOIN raw_cpc USING (patent_id)
                WHERE {cpc_level} IS NOT NULL)
            SELECT company_id, {cpc_level}, count(DISTINCT patent_id) FROM codes
            WHERE company_id IN (SELECT company_id FROM codes GROUP BY 1 HAVING {having})
            GROUP BY ALL""",
    )
    return pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)


def test_section_classifier_beats_majority_class_baseline(spark, data_dir):
    labelled = [
        row
        for row in predict_cpc_section(spark, data_dir).collect()
        if row.actual_section
    ]
    accuracy = np.mean(
        [row.actual_section == row.predicted_section for row in labelled]
    )
    baseline = max(Counter(row.actual_section for row in labelled).values()) / len(
        labelled
    )
    assert accuracy > baseline + 0.4


def test_section_classifier_has_no_label_leakage(spark, tmp_path):
    patents = [
        ("old1", "Solar panel", "2010-01-05", "H"),
        ("old2", "Solar cell", "2020-12-29", "H"),
        ("old3", "Water pump", "2010-01-05", "F"),
        ("new1", "PUMP", "2021-01-05", "A"),
        ("new2", "PUMP", "pending", "A"),
        ("new3", None, "2022-01-04", "A"),
        ("bare", "Novel solar roof", "2010-01-05", None),
    ]
    cpc_rows = [(patent, "0", section) for patent, _, _, section in patents] + [
        ("bare", "1", "B")
    ]
    folder = write_tables(
        tmp_path, raw_patents=[row[:3] for row in patents], raw_cpc=cpc_rows
    )
    assert_same_rows(
        predict_cpc_section(spark, folder),
        [
            ("new1", "A", "F"),
            ("new2", "A", "F"),
            ("new3", "A", "H"),
            ("bare", None, "H"),
        ],
    )
    untrained_rows = predict_cpc_section(spark, folder, train_through=2000).collect()
    assert [row.predicted_section for row in untrained_rows] == [None] * len(patents)


def test_company_clusters_are_compact_and_converged(spark, data_dir):
    counts = build_company_matrix(data_dir, "cpc_section")[list(CPC_SECTIONS)]
    shares = counts.div(counts.sum(axis=1), axis=0).dropna()
    clusters = (
        cluster_companies(spark, data_dir).toPandas().set_index("company_id")["cluster"]
    )
    assert (
        sorted(clusters.index) == sorted(shares.index) and clusters.between(0, 7).all()
    )
    centroids = shares.groupby(clusters).mean()
    sq_dists = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[
        np.arange(len(shares)), centroids.index.get_indexer(clusters[shares.index])
    ]
    assert np.mean(assigned_sq_dists <= sq_dists.min(axis=1)) > 0.99
    assert (
        assigned_sq_dists.sum() < 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark, odd_dir):
    df = cluster_companies(spark, odd_dir).select("company_id", "patent_count")
    assert_same_rows(df, [("c1", 3), ("c2", 2)])


@pytest.mark.parametrize("folder, min_patents", [("odd_dir", 1), ("large_dir", 10)])
def test_approx_nearest_competitors_has_high_recall(
    spark, many_tasks, request, folder, min_patents
):
    folder = request.getfixturevalue(folder)
    counts = build_company_matrix(
        folder, "cpc_subclass", f"count(DISTINCT patent_id) >= {min_patents}"
    )
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    cosines = (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool), 0
    )
    exact_top_k = {
        company: row[row > 0].nlargest(5) for company, row in cosines.iterrows()
    }

    rows = collect_rows(
        approx_nearest_competitors(spark, folder, min_patents=min_patents)
    )
    assert len({row[:2] for row in rows}) == len(rows)
    assert max(Counter(row[0] for row in rows).values()) <= 5
    assert all(
        0 < similarity == pytest.approx(cosines.at[a, b]) for a, b, similarity in rows
    )
    hits = sum(
        similarity >= exact_top_k[company].min() - 1e-9
        for company, _, similarity in rows
    )
    assert hits >= 0.97 * sum(map(len, exact_top_k.values()))


def subclasses_by_company(folder: str, year_filter: str) -> dict[str, set[str]]:
    rows = exact(
        folder,
        f"""SELECT company_id, list(cpc_subclass)
            FROM company_links JOIN raw_cpc USING (patent_id) JOIN patents USING (patent_id)
            WHERE cpc_subclass IS NOT NULL AND year {year_filter} GROUP BY 1""",
    )
    return {company: set(subclasses) for company, subclasses in rows}


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(1)
    vocabs = [
        [stem + letter for letter in "abcdefghijkl"]
        for stem in ("solar", "water", "steel")
    ]
    patents_per_topic = {2010: (150, 100, 50), 2020: (50, 100, 150)}
    titles = [
        ("Method for " + " ".join(rng.sample(vocab, 3)), f"{year}-06-01")
        for year, sizes in patents_per_topic.items()
        for vocab, size in zip(vocabs, sizes)
        for _ in range(size)
    ]
    titles += [
        (None, "2021-06-01"),
        ("Method 9", "2021-06-01"),
        ("solara solarb", "pending"),
    ]
    folder = write_tables(
        tmp_path, raw_patents=[(str(n), *row) for n, row in enumerate(titles)]
    )
    actual = [
        (
            None if topic == NO_TOPIC else {term[:5] for term in terms.split()},
            year,
            count,
            share,
        )
        for topic, terms, year, count, share in collect_rows(
            title_topics(spark, folder, topics=3)
        )
    ]
    expected = [
        ({vocab[0][:5]}, year, size, size / 3)
        for year, sizes in patents_per_topic.items()
        for vocab, size in zip(vocabs, sizes)
    ]
    assert_same_rows(actual, [*expected, (None, 2021, 2, 100.0)])


def test_topic_model_handles_large_vocabulary(spark, tmp_path):
    terms = [
        "".join(letters) for letters in itertools.product("abcdefghijklmnopq", repeat=4)
    ]
    titles = [
        " ".join(terms[start : start + 4]) for start in range(0, len(terms), 4)
    ] * 2
    patents = [(str(i), title, "2010-06-01") for i, title in enumerate(titles)]
    rows = title_topics(
        spark, write_tables(tmp_path, raw_patents=patents), topics=2
    ).collect()
    assert len(terms) > 2**16 and sum(row.patent_count for row in rows) == len(titles)
    assert NO_TOPIC not in {row.topic for row in rows}


@pytest.mark.parametrize("through_a_chain", [False, True])
def test_entity_resolution_never_merges_co_inventors(spark, tmp_path, through_a_chain):
    filler_records = [
        (f"Q{n}", f"x{n}", f"First{n}", f"Last{n}", f"place{n}") for n in range(500)
    ] * 2
    mentions = [
        *((f"M{n}", "main", "home") for n in range(5)),
        ("P", "a", "home"),
        ("P", "b", "home"),
    ]
    if through_a_chain:
        mentions[-1:] = [
            ("P", "b", "away"),
            ("N1", "middle", "away"),
            ("N2", "middle", "home"),
        ]
    records = [
        (patent, inventor, "Zoë", "Öst", location)
        for patent, inventor, location in mentions
    ]
    folder = write_tables(tmp_path, raw_inventors=records + filler_records)
    person_ids = {
        row[2]: row[3]
        for row in collect_rows(resolve_inventor_identities(spark, folder))
    }
    assert person_ids["a"] != person_ids["b"] and "main" in (
        person_ids["a"],
        person_ids["b"],
    )
    assert person_ids.get("middle", "main") == "main"


def test_entity_resolution_merges_split_ids_but_not_namesakes(spark, tmp_path):
    filler_records = [
        (f"Q{n}", f"x{n}", f"First{n}", f"Last{n}", f"place{n}") for n in range(500)
    ] * 2
    cases = [
        (("P1", "main", "Zoë", "Öst", "home"), "main", "kept"),
        (("P2", "main", "Zoë", "Öst", "home"), "main", "kept"),
        (("P3", "main", "Zoë", None, "home"), "main", "kept"),
        (("P4", "split", " Zoë", "ÖST", "home"), "main", "merged"),
        (("P5", None, "Z.", "Öst", "home"), "main", "filled"),
        (("P6", "far", "Zoë", "Öst", "abroad"), "far", "kept"),
        (("P7", "sibling", "Zack", "Öst", "abroad"), "sibling", "kept"),
        (("P8", "senior", "Bo", "Kim", "town"), "senior", "kept"),
        (("P8", "junior", "Bo", "Kim", "town"), "junior", "kept"),
        (("P9", None, "No", "Body", "home"), None, "unresolved"),
        ((None, None, None, None, None), None, "unresolved"),
    ]
    assignees = [(f"P{n}", "acme" if n <= 5 else "birch") for n in range(1, 10)]
    records = [record for record, _, _ in cases]
    folder = write_tables(
        tmp_path, raw_inventors=records + filler_records, raw_assignees=assignees
    )
    resolved = sorted(collect_rows(resolve_inventor_identities(spark, folder)))
    assert [row[3:] for row in resolved] == [case[1:] for case in cases] + [
        (record[1], "kept") for record in filler_records
    ]


def test_entity_resolution_recovers_masked_and_split_ids(spark, data_dir, tmp_path):
    records = pd.read_parquet(Path(data_dir, "raw_inventors.parquet"))
    records = records.drop_duplicates(["patent_id", "inventor_id"]).set_index("line_no")
    recurring = records[
        records.groupby("inventor_id")["patent_id"].transform("size") >= 3
    ]
    true_ids = recurring.groupby("inventor_id").sample(1, random_state=1)["inventor_id"]
    masked_lines = true_ids.index[0::2]
    split_lines = true_ids.index[1::2]
    records.loc[masked_lines, "inventor_id"] = None
    records.loc[split_lines, "inventor_id"] += "-again"
    records.reset_index().to_parquet(tmp_path / "raw_inventors.parquet")
    for table in ("raw_assignees", "raw_locations"):
        (tmp_path / f"{table}.parquet").symlink_to(Path(data_dir, f"{table}.parquet"))

    resolved = (
        resolve_inventor_identities(spark, str(tmp_path))
        .toPandas()
        .set_index("line_no")
    )
    for lines, resolution in [(masked_lines, "filled"), (split_lines, "merged")]:
        num_correct = (resolved.loc[lines, "person_id"] == true_ids[lines]).sum()
        assert num_correct > 0.8 * len(lines)
        assert (
            num_correct > 0.97 * (resolved.loc[lines, "resolution"] == resolution).sum()
        )
    assert (resolved.drop(true_ids.index)["resolution"] == "merged").mean() < 0.02
