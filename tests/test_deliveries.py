"""Tests for delivery files with mixed schemas. Lines are synthetic, some deliberately malformed."""

from functools import partial

import pytest

from patentloom.jobs.delivered import load_deliveries, load_with_rejects
from patentloom.jobs.quarantine import quarantine_bad_lines
from patentloom.plans.deliveries import conform_assignee_files, conform_patent_files
from patentloom.sources.inputs import read_input
from patentloom.sources.tsv import MalformedInputError
from tests.comparison import assert_same_rows
from tests.samples import write_tables

FILES = {
    "patent_b.tsv": "patent_id\ttitle\nP1\tSecond sighting\nP3\tGamma\textra\n",
    "patent_a.tsv": 'title\tpatent_id\r\n\r\n"Cut sho\r\nAlpha\tP1\r\nBeta"\tP2\r\n',
    "inventor_a.tsv": "inventor_id\tpatent_id\ni1\tP1\ni2\tP9\n",
    "inventor_b.tsv": "inventor_id\ni3\n",
    "assignee_a.tsv": "assignee_id\tx_organization\tpatent_id\nc1\tAcme\tP1\nc1\tLater\tP9\n",
}


@pytest.fixture
def load(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    locations_df = read_input(spark, odd_dir, "raw_locations")
    return partial(
        load_deliveries, spark, f"{tmp_path}/in", locations_df, f"{tmp_path}/out"
    )


def test_non_strict_load_rejects_malformed_lines_and_loads_valid_lines(load):
    tables = load(strict=False)
    titles_df = tables["patents"].select("patent_id", "title")
    assert_same_rows(titles_df, [("P1", "Alpha"), ("P2", 'Beta"')])
    assert_same_rows(
        tables["inventors"].select("inventor_id"), [("i1",), ("i2",), ("i3",)]
    )
    assert_same_rows(tables["companies"], [("c1", "Acme")])
    assert_same_rows(
        tables["patent_relationships"], [("P1", "i1", "c1"), ("P9", "i2", "c1")]
    )
    assert_same_rows(
        tables["rejected_lines"],
        [
            ("patent_a.tsv", 3, "bad_quoting", '"Cut sho'),
            ("patent_b.tsv", 3, "surplus_fields", "P3\tGamma\textra"),
        ],
    )


def test_strict_load_fails_on_first_malformed_line(load, tmp_path):
    with pytest.raises(MalformedInputError, match="patent_a.tsv, line 3"):
        load(strict=True)
    assert not (tmp_path / "out").exists()


def test_full_load_matches_individual_steps(spark, odd_dir):
    loaded_df = load_with_rejects(spark, odd_dir)
    expected_tables = {
        "patents": conform_patent_files(spark, odd_dir),
        "rejected_lines": quarantine_bad_lines(spark, odd_dir).drop("line_no"),
    }
    for name, expected_df in expected_tables.items():
        assert_same_rows(
            loaded_df.where(loaded_df.table_name == name).select(expected_df.columns),
            expected_df,
        )


def test_positional_company_name_fallback_logs_warning(
    spark, odd_dir, empty_dir, caplog
):
    conform_assignee_files(spark, empty_dir)
    assert "by position" not in caplog.text
    conform_assignee_files(spark, odd_dir)
    assert "by position in 1 file(s), such as assignee_c" in caplog.text


def test_loadable_and_quarantined_lines_use_separate_partitions(spark, tmp_path):
    lines = [
        ("patent_a", text) for text in ("id\ttitle", "1\tValve", "", '2\t"Pump', "3")
    ]
    quarantine_bad_lines(
        spark, write_tables(tmp_path, delivery_lines=lines), f"{tmp_path}/out"
    )
    loadable_df = spark.read.parquet(f"{tmp_path}/out/lines/outcome=loadable")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/lines/outcome=quarantine")
    assert_same_rows(loadable_df.select("fields"), [(["1", "Valve"],), (["3"],)])
    assert_same_rows(quarantined_df.select("line_text"), [('2\t"Pump',)])
