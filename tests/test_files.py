"""Tests for file readers, writers and scratch tables, using synthetic edge-case strings."""

import csv
import gzip
import itertools
import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.sources import folders, published
from patentloom.sources.inputs import MissingInputError, read_input
from patentloom.sources.scratch import (
    materialize,
    materialize_counted,
    release,
    scratch_scope,
    get_scratch_root,
)
from patentloom.sources.tsv import MalformedInputError, TsvFormat, read_tsv
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import create_df

CSV_TEST_CHARS = 'a",\t\\\r\n '
EDGE_CASE_TEXTS = [
    *(
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(CSV_TEST_CHARS, repeat=size)
    ),
    *("NA", "null", "007", "#hash", "text"),
    *("\ufeffmark", "nul\x00", "\x00", "\u2028\x85", "\U0001d400"),
    "long " * 300_000,
]


def write_tsv(path, header, rows, **dialect) -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter="\t", **dialect).writerows([header, *rows])
    return str(path)


def collect_in_file_order(df) -> list[tuple]:
    assert df.select("line_no").distinct().dropna().count() == df.count()
    return collect_rows(df.orderBy("line_no").drop("line_no"))


@pytest.fixture
def small_splits(settings):
    conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(conf):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_tsv_preserves_values(spark, tmp_path, quoting, line_end):
    rows = [(text, None, text) for text in EDGE_CASE_TEXTS] + [(None, None, None)]
    header = ["text", "a.b", "c`d"]
    dialect = {"quoting": quoting, "lineterminator": line_end}
    path = write_tsv(tmp_path / "in put+%.tsv", header, rows, **dialect)
    df = read_tsv(spark, path)
    assert df.columns == ["line_no", *header]
    assert collect_in_file_order(df) == rows


def test_read_tsv_tolerates_irregular_headers_and_rows(spark, tmp_path):
    path = tmp_path / "patents.tsv"
    header = "\ufeff\tid\ttitle\tID\tline_no\n"
    lines = '0\t1\t5" pipe\n\n1\t2\tbore 5"\n2\t3\t"\n"\t\t9\n3\t4'
    path.write_text(header + lines, "utf-8")
    df = read_tsv(spark, str(path))
    assert df.columns == ["line_no", "_c0", "id", "title", "_c3", "_c4"]
    assert [row[1:3] for row in collect_in_file_order(df)] == [
        ("1", '5" pipe'),
        ("2", 'bore 5"'),
        ("3", "\n"),
        ("4", None),
    ]


def test_tsv_null_tokens_are_opt_in(spark, tmp_path):
    path = write_tsv(
        tmp_path / "places.tsv", ["id", "country"], [("1", "NA"), ("2", "US")]
    )
    df = read_tsv(spark, path, TsvFormat(null_tokens=("NA",)))
    assert collect_in_file_order(df) == [("1", None), ("2", "US")]


def test_read_tsv_supports_gzip(spark, tmp_path):
    path = tmp_path / "places.tsv.gz"
    path.write_bytes(gzip.compress(b'id\tcity\n1\t"Two\nlines"\n\n2\n'))
    assert collect_in_file_order(read_tsv(spark, str(path))) == [
        ("1", "Two\nlines"),
        ("2", None),
    ]


def test_read_tsv_preserves_order_across_files_and_splits(
    spark, small_splits, tmp_path
):
    texts = ["plain", "two\nlines", "\n", '"\n"', "id\ttext", "\n\t\n"]
    rows = [(str(i), texts[i % len(texts)]) for i in range(3000)]
    rows[1000] = ("1000", "longer than a split\n" * 700)
    for name, part in [
        ("a 1+.tsv", rows[:50]),
        ("b%.tsv", rows[50:2900]),
        ("c.tsv", rows[2900:]),
    ]:
        write_tsv(tmp_path / name, ["id", "text"], part, lineterminator="\n")
    assert collect_in_file_order(read_tsv(spark, str(tmp_path))) == rows


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_tsv_handles_split_boundaries_within_records(
    spark, small_splits, tmp_path, quoting
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('ab\n\n"\t\r', k=rng.randint(1, 9))) for _ in range(9000)
    ]
    rows = list(zip(texts[0::3], texts[1::3], texts[2::3]))
    path = write_tsv(tmp_path / "noise.tsv", ["a", "b", "c"], rows, quoting=quoting)
    assert collect_in_file_order(read_tsv(spark, path)) == rows


def test_read_tsv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("id\ttitle\n1\tValve\n")
    (tmp_path / "b.tsv").write_text("title\tid\nPump\t2\n")
    with pytest.raises(MalformedInputError, match="b.tsv, line 1: another header"):
        read_tsv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("quote", ['"', ""])
@pytest.mark.parametrize(
    "bad_line, later_break, reason",
    [
        ('"1500"\t"Cut sho', False, "a quote is left open"),
        ('"1500"\t"Cut sho', True, "a quote is left open"),
        ('1500\t"Closed" early', False, "bad quoting"),
        ("1500\tValve\tone too many", True, "surplus fields"),
        ('1500\t"Two\nlines"\tone too many', False, "surplus fields"),
    ],
)
def test_malformed_input_error_reports_file_and_line(
    spark, small_splits, tmp_path, quote, bad_line, later_break, reason
):
    lines = [f"{quote}{i}{quote}\t{quote}Valve{quote}" for i in range(2000)]
    lines[1500] = bad_line
    if later_break:
        lines[1900] = '1900\t"A proper\nline break"'
    (tmp_path / "a.tsv").write_text("id\ttitle\n0\tPump\n")
    (tmp_path / "b c.tsv").write_text("\n".join(["id\ttitle", *lines]))
    with pytest.raises(MalformedInputError, match=f"/b c.tsv, line 1502: {reason}"):
        read_tsv(spark, str(tmp_path))


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_read_tsv_handles_mixed_line_endings(spark, small_splits, tmp_path, header_end):
    rows = [(str(i), "2018-06-19") for i in range(1500)]
    lines = [
        f"{row_id}\t{day}" + ("\r\n" if int(row_id) % 3 else "\n")
        for row_id, day in rows
    ]
    (tmp_path / "days.tsv").write_bytes(
        "".join([f"id\tday{header_end}", *lines]).encode()
    )
    assert collect_in_file_order(read_tsv(spark, str(tmp_path))) == rows


def test_read_tsv_keeps_records_identical_to_header(spark, tmp_path):
    path = write_tsv(tmp_path / "words.tsv", ["word"], [("a",), ("word",)])
    assert collect_in_file_order(read_tsv(spark, path)) == [("a",), ("word",)]


def test_missing_input_error_reports_expected_file(spark, tmp_path):
    with pytest.raises(MissingInputError, match="g_patent.tsv"):
        read_input(spark, str(tmp_path), "raw_patents")


def test_published_csv_round_trip(spark, tmp_path):
    schema = "text string, number int, last string"
    rows = [
        (text, number, text) for number, text in enumerate([*EDGE_CASE_TEXTS, "", None])
    ]
    published.write_csv(create_df(spark, rows, schema), str(tmp_path))
    assert_same_rows(published.read_csv(spark, str(tmp_path), schema), rows)


def test_published_csv_is_standard_csv(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_TEXTS[:-1]]
    published.write_csv(
        create_df(spark, rows, "one string, other string").coalesce(1), str(tmp_path)
    )
    (part_file,) = tmp_path.glob("part-*.csv")
    with open(part_file, newline="", encoding="utf-8") as file:
        assert list(map(tuple, csv.reader(file))) == [("one", "other"), *rows]


def test_single_file_csv_round_trip(spark, tmp_path):
    schema = "one string, other string"
    path = str(tmp_path / "report.csv")
    rows = [(text, text) for text in [*EDGE_CASE_TEXTS, "", None]]
    published.write_csv_file(create_df(spark, rows, schema), path)
    assert collect_rows(published.read_csv(spark, path, schema)) == rows


def test_published_csv_preserves_sort_order_across_part_files(
    spark, many_tasks, tmp_path
):
    published.write_csv(spark.range(500).orderBy(F.desc("id")), str(tmp_path))
    report_df = published.with_file_position(
        published.read_csv(spark, str(tmp_path), "id long")
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert_same_rows(report_df, [(500 - i, i) for i in range(500)])


def test_published_json_round_trip(spark, tmp_path):
    schema = "text string, texts array<string>"
    rows = [(None, []), *[(text, [text]) for text in [*EDGE_CASE_TEXTS, ""]]]
    published.write_json(create_df(spark, rows, schema).coalesce(1), str(tmp_path))
    assert_same_rows(published.read_json(spark, str(tmp_path), schema), rows)
    (part_file,) = tmp_path.glob("part-*.json")
    assert json.loads(part_file.read_bytes().splitlines()[0]) == {
        "text": None,
        "texts": [],
    }


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("rows", [0, 5])
def test_materialize_counted_returns_row_count(spark, rows):
    assert (
        materialize_counted(spark.range(9).where(F.col("id") < rows).distinct())[1]
        == rows
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert inner_df.count() == 3
    assert not any(folders.exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_release_ignores_external_and_derived_dataframes(spark, tmp_path):
    external_df = published.write_parquet(spark.range(3), str(tmp_path))
    scratch_df = materialize(external_df)
    files = scratch_df.inputFiles()
    release(external_df, scratch_df.select("id"))
    assert external_df.count() == scratch_df.count() == 3
    release(scratch_df)
    assert not any(folders.exists(spark, file) for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
