"""Test that streaming tables match batch results despite late data, restarts and replayed micro-batches."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from patentloom import Corpus
from patentloom.cli import main
from patentloom.model.base import yearly_counts
from patentloom.model.notices import get_latest_notices
from patentloom.operators.ranking import top_n_with_position
from patentloom.sources.deliveries import parse_loadable_lines
from patentloom.sources.versioned import VersionedTable
from patentloom.streaming.base import read_record_stream
from patentloom.streaming.files import LiveDeliveries, read_line_stream
from patentloom.streaming.leaderboard import LiveCompanyLeaderboard
from patentloom.streaming.links import LinkStore
from patentloom.streaming.notices import LivePatentState, LiveWeeklyNotices
from patentloom.streaming.records import (
    LiveInventors,
    LiveRelationships,
    LiveYearlyTrends,
)
from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_TABLES, create_df, build_raw_table, write_tables

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    with settings({"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def corpus(spark, odd_dir) -> Corpus:
    return Corpus.open(spark, odd_dir)


@pytest.fixture
def crashes(monkeypatch) -> list[str]:
    """Fail the second micro-batch once, right after its first write, to force a replay."""
    failed_paths = []
    original_upsert = VersionedTable.upsert

    def upsert_and_fail_once(table, rows, version):
        original_upsert(table, rows, version)
        if version == 1 and not failed_paths:
            failed_paths.append(table.folder)
            raise OSError("made-up crash")

    monkeypatch.setattr(VersionedTable, "upsert", upsert_and_fail_once)
    yield failed_paths
    assert failed_paths


def run_with_restart(start_query) -> None:
    try:
        start_query().awaitTermination()
    except StreamingQueryException as error:
        assert "made-up crash" in str(error)
        start_query().awaitTermination()


def write_landing_batch(
    landing_dir: Path, table: str, rows: list[tuple], batch_index: int
) -> None:
    """Write one batch to the landing directory. Batches are in reverse file order, so the first rows arrive late."""
    batch_size = -(-len(rows) // NUM_BATCHES)
    (landing_dir / table).mkdir(exist_ok=True)
    batch = build_raw_table(table, rows).slice(
        (NUM_BATCHES - 1 - batch_index) * batch_size, batch_size
    )
    pq.write_table(batch, landing_dir / table / f"{batch_index}.parquet")


def replay(
    spark,
    base_dir: Path,
    live_table_cls,
    stream_tables: dict[str, list[tuple]],
    *static_dfs,
):
    def start_query():
        streams = [
            read_record_stream(spark, str(base_dir / table), table)
            for table in stream_tables
        ]
        return live_table_cls(spark, str(base_dir / "live")).start(
            *streams, *static_dfs
        )

    for batch_index in range(NUM_BATCHES):
        for table_index, (table, rows) in enumerate(stream_tables.items()):
            write_landing_batch(
                base_dir, table, rows, (batch_index + table_index) % NUM_BATCHES
            )
        run_with_restart(start_query)
    return live_table_cls(spark, str(base_dir / "live")).read()


def odd(*tables: str) -> dict[str, list[tuple]]:
    return {table: EDGE_CASE_TABLES[table] * 2 for table in tables}


def test_late_first_record_reassigns_patent_year(spark, tmp_path, corpus, crashes):
    rows = [
        *EDGE_CASE_TABLES["raw_patents"],
        ("P2", "Year that empties again", "2010-01-05"),
    ]
    result_df = replay(spark, tmp_path, LiveYearlyTrends, {"raw_patents": rows})
    assert_same_rows(result_df, yearly_counts(corpus.patents))


def test_inventor_deduplication_keeps_first_record(spark, tmp_path, corpus, crashes):
    result_df = replay(
        spark,
        tmp_path,
        LiveInventors,
        odd("raw_inventors"),
        corpus.raw("raw_locations"),
    )
    assert_same_rows(result_df, corpus.inventors)


def test_relationships_join_across_batches_without_duplicates(
    spark, tmp_path, corpus, crashes
):
    result_df = replay(
        spark, tmp_path, LiveRelationships, odd("raw_inventors", "raw_assignees")
    )
    assert_same_rows(result_df, corpus.patent_relationships)


def test_skewed_join_key_is_distributed_across_tasks(spark, settings, tmp_path):
    stream_tables = {
        "raw_inventors": [("P1", f"i{number}") for number in range(2400)],
        "raw_assignees": [("P1", f"c{number}") for number in range(600)],
    }
    with settings({"spark.sql.shuffle.partitions": "8"}):
        result_df = replay(spark, tmp_path, LiveRelationships, stream_tables)
        assert result_df.count() == result_df.distinct().count() == 2400 * 600
    rows_per_task = [
        row["count"] for row in result_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_task) < 2400 * 600 / 4


def test_small_batch_lookup_prunes_buckets(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path), "patent_id", "company_id", buckets=16)
    links = [(str(number), "c1") for number in range(10_000, 14_000)]
    store.add(create_df(spark, links, "patent_id string, company_id string"), 0)
    part_files = list(tmp_path.rglob("part-*.parquet"))
    unrelated_files = [
        path
        for path in part_files
        if "12345" not in pq.read_table(path)["patent_id"].to_pylist()
    ]
    for path in unrelated_files:
        path.write_text("Made up for the test: reading this part would fail.")
    batch_df = create_df(spark, [("12345",), ("12346",)], "patent_id string")
    assert_same_rows(store.sharing_key(batch_df, 0), [("12345", "c1"), ("12346", "c1")])
    assert len(unrelated_files) > 10


def test_company_rename_reassigns_patent_counts(spark, tmp_path, crashes):
    # c5 and c1 both own P7 and resolve to the same name only after their first records arrive.
    superseded_rows = [
        ("P7", "c5", "Birch Labs"),
        ("P7", "c1", "Old"),
        ("P1", "c2", "Old"),
    ]
    rows = EDGE_CASE_TABLES["raw_assignees"] + superseded_rows
    corpus = Corpus.open(
        spark, write_tables(tmp_path, **EDGE_CASE_TABLES | {"raw_assignees": rows})
    )
    inventors_df = corpus.raw("raw_inventors")
    result_df = replay(
        spark, tmp_path, LiveCompanyLeaderboard, {"raw_assignees": rows}, inventors_df
    )
    assert_same_rows(result_df, top_n_with_position(corpus.company_counts(), "name"))


def test_duplicate_notices_count_once_in_issue_week(spark, tmp_path, crashes):
    assert_same_rows(
        replay(spark, tmp_path, LiveWeeklyNotices, odd("patent_updates")),
        [
            (date(2026, 2, 23), "correct", 1, 0),
            (date(2026, 3, 2), "correct", 1, 1),
            (date(2026, 3, 2), "withdraw", 4, 0),
            (date(2026, 3, 2), "Withdraw", 1, 0),
            (date(2026, 3, 2), "Unknown", 1, 0),
            (date(2026, 3, 2), "new", 2, 1),
            (date(2026, 3, 9), "correct", 1, 0),
        ],
    )


def test_older_notice_does_not_overwrite_newer(spark, tmp_path, corpus, crashes):
    stream_tables = {"patent_updates": EDGE_CASE_TABLES["patent_updates"]}
    result_df = replay(spark, tmp_path, LivePatentState, stream_tables)
    assert_same_rows(result_df, get_latest_notices(corpus.raw("patent_updates")))


def test_delivered_files_are_loaded_exactly_once(
    spark, settings, tmp_path, corpus, crashes
):
    lines_by_file = defaultdict(list)
    for name, line in EDGE_CASE_TABLES["delivery_lines"]:
        lines_by_file[name].append(line)
    landing_dir = tmp_path / "landing"
    live_table = LiveDeliveries(spark, str(tmp_path / "live"))
    landing_dir.mkdir()
    with settings({"spark.sql.files.maxPartitionBytes": "64"}):
        for batch_index in range(NUM_BATCHES):
            for name in list(lines_by_file)[batch_index::NUM_BATCHES]:
                (landing_dir / name).write_bytes(
                    "\r\n".join([*lines_by_file[name], ""]).encode()
                )
            run_with_restart(
                lambda: live_table.start(read_line_stream(spark, str(landing_dir)))
            )

    expected_df = parse_loadable_lines(corpus.raw("delivery_lines")).select(
        "file_name", "header", "fields"
    )
    assert_same_rows(live_table.lines().drop("line_no"), expected_df)
    loaded = Counter(row.file_name for row in expected_df.collect())
    expected_counts = [
        (name, loaded[name], len(lines) - 1 - loaded[name])
        for name, lines in lines_by_file.items()
    ]
    assert_same_rows(live_table.read(), expected_counts)


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, corpus):
    (tmp_path / "patent_updates").mkdir()
    live_table = LivePatentState(
        spark, str(tmp_path / "live"), "1 second", state_partitions=3
    )
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(
            tmp_path, "patent_updates", EDGE_CASE_TABLES["patent_updates"], batch_index
        )
    query = live_table.start(
        read_record_stream(spark, str(tmp_path / "patent_updates"), "patent_updates", 2)
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 3
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        query.stop()
    assert_same_rows(
        live_table.read(), get_latest_notices(corpus.raw("patent_updates"))
    )


def test_cli_streams_from_landing_directory(spark, tmp_path, odd_dir, capsys):
    write_landing_batch(
        tmp_path, "raw_inventors", EDGE_CASE_TABLES["raw_inventors"], NUM_BATCHES - 1
    )
    main(
        [
            "stream",
            "inventors",
            str(tmp_path),
            str(tmp_path / "out"),
            "--data-dir",
            odd_dir,
        ]
    )
    assert "Ann Lee" in capsys.readouterr().out
