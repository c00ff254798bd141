"""Test audit, career, geography and trend queries against hand-computed results on synthetic data."""

from datetime import date

import pytest

from patentloom.catalog import queries
from tests.comparison import assert_same_rows
from tests.samples import write_tables

SAMPLE = {
    "raw_patents": [
        ("P1", "Valve", "2018-01-02", "utility", "10"),
        ("P1", "Other title", "2018-01-02", "utility", "99"),
        ("P2", "Pump", "2019-01-01", "utility", "20"),
        ("P3", "Lens", "2019-01-08", "utility", "many"),
        ("P4", "Chair", "2021-01-05", "design", "1"),
        ("P5", "Gear", "5/6/2020"),
        ("P5", "Gear", "2020-06-05"),
        (None, "No id", "2018-01-02"),
    ],
    "raw_inventors": [
        ("P1", "a", "Ann", "Lee", "us"),
        ("P1", "b", "Bo", "Kim", "de"),
        ("P2", "a", "Ann", "Lee", "de"),
        ("P3", "c", "Ann", "Lee", "jp"),
        ("P3", "b", "Bo", "Kim", "de"),
        ("P4", "a", "Ann", "Lee", "us"),
        ("P9", "b", "Bo", "Kim", "zz"),
        ("P2", None),
    ],
    "raw_assignees": [
        ("P1", "x", "Acme", "us"),
        ("P2", "y", "Birch", "de"),
        ("P3", "x", "Acme", "us"),
        ("P3", "y", "Birch", "de"),
        ("P5", "x", "Acme", "us"),
        ("P9", "x", "Acme", "us"),
    ],
    "raw_locations": [
        ("us", "US", "Ada"),
        ("de", "DE", "Ulm"),
        ("jp", "JP", "Kobe"),
        ("us", "CA"),
    ],
    "raw_cpc": [
        (f"P{number}", "0", section) for number, section in zip("12338", "HAHAH")
    ],
    "raw_wipo": [("P1", "Optics"), ("P2", "Optics"), ("P3", "Engines")],
}

EXPECTED = {
    "audit_primary_keys": [
        ("patents", 8, 1, 2, 2),
        ("inventors", 8, 1, 2, 4),
        ("companies", 6, 0, 2, 4),
        ("locations", 4, 0, 1, 1),
    ],
    "audit_foreign_keys": [
        ("patent_id", 8, 1, 1),
        ("inventor_id", 8, 0, 0),
        ("company_id", 8, 0, 0),
        ("inventor_location_id", 7, 1, 1),
        ("cpc_patent_id", 5, 1, 1),
        ("wipo_patent_id", 3, 0, 0),
    ],
    "audit_link_coverage": [
        (2018, 1, 1, 0, 0, 0),
        (2019, 2, 2, 0, 0, 0),
        (2021, 1, 0, 1, 0, 0),
        (0, 1, 0, 0, 1, 0),
    ],
    "audit_conflicting_repeats": [
        ("patents", "P1", 2, 2, 1, 1),
        ("patents", "P5", 2, 2, 16, 1),
        ("inventors", "a", 3, 2, 1, 1),
        ("inventors", "b", 3, 2, 4, 1),
        ("locations", "us", 2, 2, 1, 1),
    ],
    "audit_namesakes": [("inventor", "Ann Lee", 2, 3, 2)],
    "audit_date_formats": [("9/9/9999", 1, 1, "5/6/2020")],
    "inventor_careers": [
        ("a", 3, date(2018, 1, 2), date(2021, 1, 5), 3, 2, 735),
        ("b", 2, date(2018, 1, 2), date(2019, 1, 8), 2, 2, 371),
        ("c", 1, date(2019, 1, 8), date(2019, 1, 8), 1, 1, None),
    ],
    "inventor_company_moves": [("a", "P2", date(2019, 1, 1), "x", "y")],
    "inventor_migration": [("US", "DE", 1, 1), ("DE", "US", 1, 1)],
    "location_hubs": [
        ("us", "Ada", "US", 2, 1, 1),
        ("de", "Ulm", "DE", 3, 2, 1),
        ("jp", "Kobe", "JP", 1, 1, 1),
        ("zz", None, "Unknown", 1, 1, 1),
    ],
    "country_fractional_counts": [
        ("US", 2.5, 3, 2),
        ("DE", 2.0, 3, 1),
        ("JP", 0.5, 1, 0),
    ],
    "country_collaboration": [(2018, "DE", "US", 1), (2019, "DE", "JP", 1)],
    "country_specialisation": [
        ("US", "Optics", 2, 5 / 3),
        ("DE", "Optics", 1, 5 / 6),
        ("DE", "Engines", 1, 1.25),
        ("JP", "Engines", 1, 2.5),
    ],
    "cross_border_ownership": [
        ("US", "US", 1, 50.0),
        ("US", "DE", 1, 50.0),
        ("DE", "US", 3, 75.0),
        ("DE", "DE", 1, 25.0),
        ("JP", "US", 1, 50.0),
        ("JP", "DE", 1, 50.0),
    ],
    "company_profiles": [
        ("x", "Acme", 4, 3, 2018, 2019, "H"),
        ("y", "Birch", 2, 3, 2019, 2019, "A"),
    ],
    "top_companies_per_year": [
        (2018, 1, "Acme", 1, None),
        (2019, 1, "Birch", 2, None),
        (2019, 2, "Acme", 1, 1),
    ],
    "team_size_trends": [
        (2018, 1, 2.0, 2, 0.0, 100.0),
        (2019, 2, 1.5, 2, 50.0, 50.0),
        (2021, 1, 1.0, 1, 100.0, 0.0),
    ],
    "claim_count_trends": [
        (2018, "utility", 1, 0, 10.0, 10.0, 10),
        (2019, "utility", 2, 1, 20.0, 20.0, 20),
        (2021, "design", 1, 0, 1.0, 1.0, 1),
    ],
}


@pytest.fixture(scope="module")
def sample_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **SAMPLE)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, sample_dir, name):
    assert_same_rows(queries()[name](spark, sample_dir), EXPECTED[name])


def test_rolling_counts_read_only_stored_sketches(spark, sample_dir):
    rolling_df = queries()["approx_rolling_inventors"](spark, sample_dir)
    assert all("field_year_sketches" in file for file in rolling_df.inputFiles())
    optics_rows = [
        ("Optics", year, 2 if year < 2023 else 1) for year in range(2018, 2024)
    ]
    assert_same_rows(
        rolling_df, optics_rows + [("Engines", year, 2) for year in range(2019, 2024)]
    )
