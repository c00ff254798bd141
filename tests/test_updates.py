"""Tests for versioned tables and the patent register that uses them to apply updates."""

import pytest
from pyspark.sql import functions as F

from patentloom import Corpus
from patentloom.cli import main
from patentloom.jobs.history import (
    patent_version_history,
    patents_as_of,
    get_versions_as_of,
)
from patentloom.jobs.updates import PatentRegister, refresh_yearly_counts
from patentloom.jobs.withdrawals import cascade_withdrawals
from patentloom.sources.versioned import VersionedTable
from patentloom.statements import statement
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import create_df, march_datetime, write_tables

SCHEMA = "id string, value int"


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], snapshot_after=3)
    assert table.read().count() == 0
    current_state, expected_by_version = {}, []
    for version, keys in enumerate(["ab", "bc", "", "ad", "d"]):
        changes = dict.fromkeys(keys, version or None)
        table.upsert(create_df(spark, changes.items(), SCHEMA), version)
        current_state |= changes
        expected_by_version.append(list(current_state.items()))
    for version, expected_rows in enumerate(expected_by_version):
        assert_same_rows(table.read(version), expected_rows)
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["version=2"]


def test_upsert_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 0, 1):
        table.upsert(create_df(spark, [("a", 1)], SCHEMA), version)
    assert collect_rows(table.read()) == [("a", 1), ("a", 1)]


def test_uncommitted_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(create_df(spark, [("a", 0), ("b", 0)], SCHEMA), 0)
    uncommitted_writer = create_df(spark, [("a", 1)], SCHEMA).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(str(tmp_path / "changes/version=1"))
    assert_same_rows(table.read(), [("a", 0), ("b", 0)])

    table.upsert(
        create_df(spark, [("a", 1), ("b", 1)], SCHEMA), table.latest_version() + 1
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


@pytest.fixture
def register(spark, odd_dir, tmp_path) -> PatentRegister:
    seeded_register = PatentRegister(spark, str(tmp_path))
    seeded_register.seed(Corpus.open(spark, odd_dir).patents)
    return seeded_register


def test_merge_handles_out_of_order_and_duplicate_notices(spark, odd_dir, register):
    corpus = Corpus.open(spark, odd_dir)
    notices_df = corpus.raw("patent_updates")
    register.refresh_yearly_counts()
    register.merge(notices_df.where(F.col("update_id").isin(2, 5, 6)))
    register.refresh_yearly_counts()
    register.merge(notices_df.where(F.col("update_id").isin(1, 3, 4, 7)))
    register.merge(notices_df)

    reference_sql = statement("patentloom.jobs", "upsert_patent_updates")
    assert_matches_sql(register.patents(), reference_sql, odd_dir)
    assert_same_rows(register.patents(version=0).drop("last_update_id"), corpus.patents)
    counts_df = (
        register.refresh_yearly_counts()
        .where("count_after > 0")
        .select("year", "count_after")
    )
    expected_df = (
        register.patents().where("year BETWEEN 2001 AND 2025").groupBy("year").count()
    )
    assert_same_rows(counts_df, expected_df)


def test_invalid_notices_are_quarantined_across_merges(spark, odd_dir, register):
    notices_df = Corpus.open(spark, odd_dir).raw("patent_updates")
    for update_id in (11, 12, 12):
        register.merge(notices_df.where(F.col("update_id") == update_id))
    assert_same_rows(register.ignored_notices(), notices_df.where("update_id >= 11"))


def test_yearly_counts_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(refresh_yearly_counts(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        refresh_yearly_counts(spark, odd_dir, str(tmp_path)), first_run_rows
    )


def test_version_history_reproduces_point_in_time_state(spark, odd_dir, register):
    notices_df = Corpus.open(spark, odd_dir).raw("patent_updates")
    register.merge(notices_df.where("issued_at <= TIMESTAMP_NTZ '2026-03-05'"))
    as_of_df = get_versions_as_of(
        patent_version_history(spark, odd_dir), march_datetime(5)
    )
    columns = ["patent_id", "title", "filing_date"]
    assert_same_rows(as_of_df.select(columns), register.patents().select(columns))


def test_sql_reflects_updates_until_next_load(spark, odd_dir, tmp_path, capsys):
    output_dir = str(tmp_path)

    def query_title() -> str:
        main(["sql", output_dir, "SELECT title FROM patents WHERE patent_id = 'P1'"])
        return capsys.readouterr().out

    main(["load", odd_dir, output_dir])
    main(["update", f"{odd_dir}/patent_updates.parquet", output_dir])
    assert "Newest" in query_title()
    main(["load", odd_dir, output_dir])
    assert "Solar valve" in query_title()


def test_repeated_merge_writes_no_duplicates(spark, odd_dir, tmp_path):
    corpus = Corpus.open(spark, odd_dir)
    register = PatentRegister(spark, str(tmp_path))
    register.seed(corpus.patents)
    register.merge(corpus.raw("patent_updates"))
    files_before = set(tmp_path.rglob("*"))
    register.merge(corpus.raw("patent_updates"))
    assert set(tmp_path.rglob("*")) == files_before
    assert_same_rows(register.ignored_notices().select("update_id"), [(11,), (12,)])


def test_as_of_includes_notice_issued_at_exact_timestamp(spark, odd_dir):
    as_of_df = patents_as_of(spark, odd_dir, "2026-03-03 00:00:00")
    titles = dict(collect_rows(as_of_df.select("patent_id", "title")))
    assert titles["P1"] == "Overtaken" and not {"P2", "N1"} & titles.keys()
    assert all("patent_history" in file for file in as_of_df.inputFiles())


def test_withdrawals_cascade_to_relationships_and_leaderboards(spark, tmp_path):
    changes = [("P1", "withdraw"), ("P2", "withdraw"), ("P3", "withdraw"), ("P3", None)]
    input_dir = write_tables(
        tmp_path,
        raw_inventors=[
            (patent_id, "i1", "Ann", "Lee") for patent_id in ("P1", "P2", "P3")
        ],
        raw_assignees=[
            ("P1", "c1", "Acme"),
            ("P2", "c1", "Acme"),
            ("P3", "c2", "Birch"),
        ],
        patent_updates=[
            (n, *c, None, None, march_datetime(n), march_datetime(9))
            for n, c in enumerate(changes, 1)
        ],
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert_same_rows(
            cascade_withdrawals(spark, input_dir, str(output_dir)),
            [
                ("top_inventors", "Ann Lee", 3, 1, 1, 1),
                ("top_companies", "Acme", 2, 0, 1, None),
                ("top_companies", "Birch", 1, 1, 2, 1),
            ],
        )
    assert (
        output_dir / "top_companies.csv"
    ).read_text() == "name,patent_count\nBirch,1\n"
    latest_snapshot_df = spark.read.parquet(
        str(output_dir / "relationships_in_force/snapshots/version=3")
    )
    assert collect_rows(latest_snapshot_df) == [("P3", "i1", "c2")]
