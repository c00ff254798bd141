"""Test that estimates and samples match exact results within their stated error bounds."""

import math
from collections import Counter

import pytest

from patentloom.jobs.sampling import SAMPLED_TABLES, linked_patent_sample
from patentloom.plans import estimates
from tests.comparison import assert_same_rows, exact, collect_rows
from tests.samples import write_tables


@pytest.fixture(params=["odd_dir", "empty_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_counts: dict, exact_counts: dict) -> None:
    assert estimated_counts.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(estimated_counts[key] - count) <= max(2, 0.05 * count), key


def test_approx_country_year_counts_are_within_tolerance(spark, folder):
    exact_rows = exact(
        folder,
        """SELECT coalesce(country, 'Unknown'), year, count(*),
                  count(DISTINCT patent_id), count(DISTINCT inventor_id)
           FROM raw_inventors JOIN patents USING (patent_id) LEFT JOIN places USING (location_id)
           WHERE inventor_id IS NOT NULL AND year BETWEEN 2001 AND 2025 GROUP BY ALL""",
    )
    estimated_rows = collect_rows(estimates.approx_country_year_counts(spark, folder))
    for index in (3, 4):
        assert_close_counts(
            *[
                {row[:3]: row[index] for row in rows}
                for rows in (estimated_rows, exact_rows)
            ]
        )


def test_approx_rolling_inventor_counts_are_within_tolerance(spark, folder):
    exact_rows = exact(
        folder,
        """SELECT (wipo_field_title, end_year), count(DISTINCT inventor_id)
           FROM inventor_links JOIN patents USING (patent_id) JOIN raw_wipo USING (patent_id)
           JOIN range(2001, 2026) t(end_year) ON year BETWEEN end_year - 4 AND end_year
           WHERE wipo_field_title IS NOT NULL GROUP BY ALL""",
    )
    estimated_rows = collect_rows(estimates.approx_rolling_inventors(spark, folder))
    assert_close_counts({row[:2]: row[2] for row in estimated_rows}, dict(exact_rows))


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    counts = dict(
        exact(
            folder,
            """SELECT entity, list(n) FROM (
                   SELECT 'inventor' AS entity, count(*) AS n
                   FROM inventor_links GROUP BY inventor_id
                   UNION ALL SELECT 'company', count(*) FROM company_links GROUP BY company_id
               ) GROUP BY entity""",
        )
    )
    estimated_rows = collect_rows(estimates.approx_count_quantiles(spark, folder))
    assert len(estimated_rows) == 5 * len(counts)
    for entity, percentile, n, quantile in estimated_rows:
        assert n == len(counts[entity]) and quantile in counts[entity]
        assert (
            sum(count < quantile for count in counts[entity])
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(count <= quantile for count in counts[entity])
            >= (percentile / 100 - 0.001) * n - 1
        )


def assert_finds_heavy_hitters(spark, folder: str, min_share: float) -> None:
    counts_sql = "SELECT inventor_id, count(inventor_id) FROM raw_inventors GROUP BY 1"
    exact_counts = dict(exact(folder, counts_sql))
    total = sum(exact_counts.values())
    estimated_rows = collect_rows(
        estimates.approx_prolific_inventors(spark, folder, min_share)
    )
    assert {row[0] for row in estimated_rows} >= {
        key for key in exact_counts if exact_counts[key] > min_share * total
    }
    for inventor_id, estimate, reported_total in estimated_rows:
        assert (
            reported_total == total
            and exact_counts[inventor_id] >= min_share / 2 * total
        )
        assert abs(estimate - exact_counts[inventor_id]) <= min_share / 4 * total


def test_prolific_inventors(spark, folder):
    assert_finds_heavy_hitters(spark, folder, 0.0002)


def test_prolific_inventors_when_multiple_sketches_overflow(spark, settings, large_dir):
    with settings({"spark.sql.files.maxPartitionBytes": "256k"}):
        assert_finds_heavy_hitters(spark, large_dir, 0.003)


def test_prolific_inventors_clustered_at_start_or_end_of_input(spark, tmp_path):
    inventor_ids = (
        ["early"] * 205 + [f"once{number}" for number in range(20_000)] + ["late"] * 205
    )
    input_dir = write_tables(
        tmp_path, raw_inventors=[(None, inventor_id) for inventor_id in inventor_ids]
    )
    assert_finds_heavy_hitters(spark, input_dir, 0.01)


def test_samples_ten_percent_of_patents_with_all_related_rows(spark, folder, tmp_path):
    sample_df = linked_patent_sample(spark, folder, str(tmp_path))
    sampled_patents = {row[0]: row[1:] for row in collect_rows(sample_df)}
    patent_ids = {row[0] for row in exact(folder, "SELECT patent_id FROM patents")}
    assert sampled_patents.keys() <= patent_ids
    assert (
        abs(len(sampled_patents) - 0.1 * len(patent_ids))
        <= 4 * math.sqrt(0.09 * len(patent_ids)) + 1
    )
    for index, table in enumerate(SAMPLED_TABLES):
        all_rows = exact(folder, f"SELECT patent_id, * FROM {table}")
        related_rows = [row for row in all_rows if row[0] in sampled_patents]
        written_df = spark.read.parquet(str(tmp_path / "sample" / f"{table}.parquet"))
        assert_same_rows(written_df, [row[1:] for row in related_rows])
        expected_counts = Counter(row[0] for row in related_rows)
        assert all(
            row_counts[index] == expected_counts[patent_id]
            for patent_id, row_counts in sampled_patents.items()
        )


def test_sampling_is_independent_of_row_order(spark, tmp_path_factory):
    patents = [(str(number),) for number in range(300)]
    sample_dfs = [
        linked_patent_sample(
            spark, write_tables(tmp_path_factory.mktemp("draw"), raw_patents=rows)
        )
        for rows in (patents, patents[::-1])
    ]
    assert_same_rows(*sample_dfs)
