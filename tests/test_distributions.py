"""Test shares, ranks and distributions of small count tables against hand-computed results."""

import math

import pytest

from patentloom.plans.distributions import (
    compute_box_stats,
    density,
    compute_histogram,
    sum_top_and_rest,
)
from patentloom.plans.rankings import (
    top_n_with_rank,
    top_n_with_overall_share,
    top_n_with_relative_share,
)
from patentloom.plans.trends import get_latest_growth, with_growth
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import create_df


@pytest.fixture
def board(spark):
    """Return a factory for patent count DataFrames, with names assigned in descending order."""

    def build_counts_df(*counts: int):
        rows = [(f"n{99 - index}", count) for index, count in enumerate(counts)]
        return create_df(spark, rows, "name string, patent_count long")

    return build_counts_df


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_ties_have_same_rank_but_distinct_row_numbers(board):
    counts_df = board(2, *[1] * 11)
    assert column(top_n_with_rank(counts_df, "name"), "rank") == [1] + [2] * 9
    assert column(top_n_with_relative_share(counts_df, "name"), "rank") == list(
        range(1, 11)
    )


def test_shares_of_overall_total_and_top_n_total(board):
    counts_df = board(2, *[1] * 18)
    assert (
        column(top_n_with_overall_share(counts_df, "name"), "percentage")
        == [10.0] + [5.0] * 9
    )
    assert (
        column(top_n_with_relative_share(counts_df, "name"), "percentage")
        == [18.18] + [9.09] * 9
    )


def test_overall_share_rounds_half_up_and_relative_share_half_even(board):
    assert column(top_n_with_overall_share(board(31, 1), "name"), "percentage") == [
        96.88,
        3.13,
    ]
    assert column(top_n_with_relative_share(board(31, 1), "name"), "percentage") == [
        96.88,
        3.12,
    ]


def test_single_name_has_100_percent_share(board):
    assert collect_rows(top_n_with_overall_share(board(7), "name")) == [
        ("n99", 7, 100.0)
    ]


@pytest.mark.parametrize(
    "counts, expected", [([2] + [1] * 9, (6, 5)), ([9, 3], (12, 0)), ([], (0, 0))]
)
def test_sums_top_five_and_rest(board, counts, expected):
    assert collect_rows(sum_top_and_rest(board(*counts))) == [expected]


def test_box_stats_with_outlier(board):
    assert collect_rows(compute_box_stats(board(537, 36, 5, 1, 1), [])) == [
        (5, 1, 1, 5, 36, 537, 1, 36, 1)
    ]


def test_quartiles_are_interpolated(board):
    assert collect_rows(compute_box_stats(board(1, 2, 4, 8), [])) == [
        (4, 1, 1.75, 3, 5, 8, 1, 8, 0)
    ]


def test_histogram_bins_are_left_closed_and_last_includes_maximum(board):
    histogram_df = compute_histogram(board(1, 2, 3, 9), bins=4)
    assert_same_rows(
        histogram_df, [(1, 1.0, 3.0, 2), (2, 3.0, 5.0, 1), (4, 7.0, 9.0, 1)]
    )


def test_equal_counts_have_one_bin_and_unit_bandwidth(board):
    assert collect_rows(compute_histogram(board(4, 4, 4))) == [(1, 4.0, 4.0, 3)]
    peak = 1 / math.sqrt(math.tau)
    assert_same_rows(
        density(board(4, 4, 4), points=2), [(1, 4.0, peak), (2, 4.0, peak)]
    )


def test_growth_uses_previous_available_year(spark):
    yearly_df = create_df(
        spark, [(2018, 2), (2021, 1), (2026, 1)], "year int, patent_count long"
    )
    expected = [(2018, 2, 2, None), (2021, 1, 3, -50.0), (2026, 1, 4, 0.0)]
    assert_same_rows(with_growth(yearly_df), expected)
    assert collect_rows(get_latest_growth(yearly_df.where("year = 2018"))) == [
        (2018, 0.0)
    ]
