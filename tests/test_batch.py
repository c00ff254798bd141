"""End-to-end batch tests from TSV files to reports, with hand-computed results for synthetic data."""

import csv
import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from patentloom import Corpus, StoredModel
from patentloom.cli import main
from patentloom.jobs.batch import open_model, run_batch
from patentloom.jobs.outputs import Outputs
from patentloom.jobs.panels import chart_panels, key_metrics
from patentloom.jobs.reports import publish_report_files, technology_files
from patentloom.model.stored import IncompleteLoadError
from patentloom.plans.tables import run_sql
from patentloom.sources.inputs import REQUIRED_INPUTS, TSV_FILES, MissingInputError
from patentloom.sources.tsv import MalformedInputError
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import write_tables

SAMPLE = {
    "raw_patents": """
        patent_id|patent_title|patent_date
        P1|Alpha|2018-06-19
        P2||2018-07-03
        P1|Later copy|2019-01-01
        P3|Gamma|bad
        P4|Delta|2021-03-02
        007|Epsilon|2000-12-26
        P5|Zeta|2026-01-06""",
    "raw_inventors": """
        patent_id|inventor_id|disambig_inventor_name_first|disambig_inventor_name_last|location_id
        P1|i1|Ann|Lee|l1
        P2|i1|Anne|Lee|l2
        P1|i2|Ann|Lee|l2
        P3|i3||Öst|l9
        P4|i4|||
        P5|i5|Bo|Kim|l1
        P9|i3||Öst|l1
        P2||No|Id|l1""",
    "raw_assignees": """
        patent_id|sequence|assignee_id|disambig_assignee_organization
        P1|0|c1|Acme
        P1|1|c2|Birch
        P2|0|c1|Acme Inc
        P3|0|c3|
        P4|0|c2|Birch
        P9|0|c1|Acme""",
    "raw_locations": "location_id|disambig_country\nl1|US\nl1|DE\nl2|NA",
    "raw_cpc": "patent_id|cpc_section\nP1|H\nP1|H\nP2|A\nP3|",
    "raw_wipo": "patent_id|wipo_field_title\nP1|Engines, pumps\nP2|Optics\nP3|Engines, pumps",
}


def write_files(folder: Path, **overrides: str | None) -> str:
    """Write the sample as TSV files. An override replaces a file's content; None omits the file."""
    folder.mkdir(exist_ok=True)
    for table, text in (SAMPLE | overrides).items():
        if text is not None:
            lines = [
                line.strip().replace("|", "\t") for line in text.strip().splitlines()
            ]
            (folder / TSV_FILES[table]).write_text("\n".join(lines) + "\n", "utf-8")
    return str(folder)


def read_csv_rows(path: Path) -> list[list[str]]:
    (csv_path,) = path.glob("part-*.csv") if path.is_dir() else [path]
    with open(csv_path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("inputs"))


@pytest.fixture(scope="module")
def finished(spark, inputs, odd_dir, tmp_path_factory) -> tuple[Path, dict[str, int]]:
    """Return the output directory and row counts of a sample run that overwrote other data."""
    output_dir = tmp_path_factory.mktemp("outputs")
    run_batch(spark, odd_dir, str(output_dir))
    return output_dir, dict(collect_rows(run_batch(spark, inputs, str(output_dir))))


def test_batch_overwrites_outputs_and_returns_row_counts(finished):
    assert finished[1] == {
        "patents": 6,
        "inventors": 5,
        "companies": 3,
        "patent_relationships": 8,
        "clean_patents": 6,
        "clean_inventors": 5,
        "clean_companies": 3,
        "top_inventors": 3,
        "top_companies": 3,
        "country_trends": 2,
        "join_results": 7,
        "cpc_analysis": 2,
        "wipo_analysis": 2,
        "patent_report": 1,
    }


@pytest.mark.parametrize(
    "report, expected",
    [
        ("top_inventors", "name|patent_count;Öst|2;Ann Lee|2;|1"),
        ("top_companies", "name|patent_count;Acme|3;Birch|2;Unknown|1"),
        ("country_trends", "country|patent_count;US|2;NA|1"),
        ("cpc_analysis", "cpc_section|count;A|1;H|2"),
        ("wipo_analysis", "wipo_field_title|patent_count;Engines, pumps|2;Optics|1"),
        (
            "join_results",
            "patent_id|title|inventor_name|company_name;"
            "P1|Alpha|Ann Lee|Acme;P1|Alpha|Ann Lee|Acme;"
            "P1|Alpha|Ann Lee|Birch;P1|Alpha|Ann Lee|Birch;P2|Unknown|Ann Lee|Acme;"
            "P3|Gamma|Öst|Unknown;P4|Delta||Birch",
        ),
    ],
)
def test_reports_are_sorted_csv_with_header(finished, report, expected):
    expected_rows = [row.split("|") for row in expected.split(";")]
    assert read_csv_rows(finished[0] / f"{report}.csv") == expected_rows


def test_json_report_is_single_document(finished):
    report_path = finished[0] / "patent_report.json"

    def build_records(key, *entries):
        return [{key: value, "patent_count": count} for value, count in entries]

    assert list(json.loads(report_path.read_bytes()).items()) == [
        ("total_patents", 6),
        ("total_inventors", 5),
        ("total_companies", 3),
        ("top_inventors", build_records("name", ("Öst", 2), ("Ann Lee", 2), ("", 1))),
        (
            "top_companies",
            build_records("name", ("Acme", 3), ("Birch", 2), ("Unknown", 1)),
        ),
        ("top_countries", build_records("country", ("US", 2), ("NA", 1))),
        ("yearly_trends", build_records("year", (2018, 2), (2021, 1))),
    ]


@pytest.mark.parametrize("table", REQUIRED_INPUTS)
def test_missing_required_file_fails_before_any_write(spark, tmp_path, table):
    with pytest.raises(MissingInputError, match=TSV_FILES[table]):
        run_batch(
            spark, write_files(tmp_path / "in", **{table: None}), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("table", ["raw_patents", "raw_wipo"])
def test_malformed_line_fails_before_any_write(spark, tmp_path, table):
    malformed_input = {table: SAMPLE[table].replace("P2|", 'P2|"')}
    with pytest.raises(
        MalformedInputError, match=f"{TSV_FILES[table]}, line 3: a quote"
    ):
        run_batch(
            spark,
            write_files(tmp_path / "in", **malformed_input),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_reusing_completed_run_id_overwrites_all_outputs(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    run_batch(spark, inputs, str(output_dir), "nightly")
    reduced_input_dir = write_files(
        tmp_path / "in", raw_patents="patent_id\nP1", raw_wipo=None
    )
    counts = dict(
        collect_rows(run_batch(spark, reduced_input_dir, str(output_dir), "nightly"))
    )
    assert (
        counts["patents"] == counts["clean_patents"] == 1
        and "wipo_analysis" not in counts
    )
    assert read_csv_rows(output_dir / "wipo_analysis.csv") == [
        ["wipo_field_title", "patent_count"]
    ]


def test_reports_are_plain_files_and_preserve_special_characters(spark, tmp_path):
    name = ' A, "B"\\\r\n007 '
    link_tables = {
        "raw_inventors": [("01", "i1")],
        "raw_assignees": [("01", "c1", name)],
    }
    input_dir = write_tables(tmp_path, raw_patents=[("01", "T")], **link_tables)
    rows = collect_rows(publish_report_files(spark, input_dir, str(tmp_path / "out")))
    fields_by_position = {(file, position): fields for file, position, fields in rows}
    assert fields_by_position["join_results.csv", 1] == ("01", "T", "", name)
    assert fields_by_position["cpc_analysis.csv", 0] == ("cpc_section", "count")
    assert fields_by_position["patent_report.json", 0][::6] == (
        "total_patents",
        "yearly_trends",
    )
    assert len(rows) == 10
    assert read_csv_rows(tmp_path / "out/top_companies.csv") == [
        ["name", "patent_count"],
        [name, "1"],
    ]


def test_clean_patents_without_year_column_give_empty_trend(spark, finished, tmp_path):
    output_dir = tmp_path / "out"
    shutil.copytree(
        finished[0], output_dir, ignore=shutil.ignore_patterns("clean_patents")
    )
    (output_dir / "clean_patents").mkdir()
    (output_dir / "clean_patents/part-0.csv").write_text(
        "patent_id,title\nP1,Alpha\nP2,Beta\n"
    )
    outputs = Outputs(spark, str(output_dir))
    assert collect_rows(key_metrics(outputs)) == [(2, 5, 3, 2, None, None)]
    assert "trend" not in {row.panel for row in chart_panels(outputs).collect()}


def test_missing_optional_file_or_column_skips_only_its_report(spark, tmp_path):
    missing_file_dir = write_files(tmp_path / "a", raw_wipo=None)
    missing_column_dir = write_files(
        tmp_path / "b", raw_cpc="patent_id|cpc_class\nP1|H01"
    )
    assert list(technology_files(Corpus.open(spark, missing_file_dir))) == [
        "cpc_analysis"
    ]
    assert list(technology_files(Corpus.open(spark, missing_column_dir))) == [
        "wipo_analysis"
    ]


def test_unreadable_optional_file_raises(spark, tmp_path):
    (tmp_path / "raw_cpc.parquet").write_text(
        "Made up for the test: this is not Parquet."
    )
    with pytest.raises(Exception, match="not a Parquet file"):
        technology_files(Corpus.open(spark, str(tmp_path)))


def test_missing_or_nonstandard_columns_use_fallbacks(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path,
        raw_patents="patent_id\nP1",
        raw_inventors="person|patent_id|disambig_inventor_name_last\ni1|P1|Lee",
        raw_assignees="owner|label|firm\nc1|0|Acme",
    )
    corpus = Corpus.open(spark, input_dir)
    assert collect_rows(corpus.patents) == [
        ("P1", "Patent P1", "Abstract available", None, 2020)
    ]
    assert collect_rows(corpus.inventors) == [("i1", "Inventor_i1", "Unknown")]
    assert collect_rows(corpus.companies) == [("c1", "0")]
    assert "by position, from column label" in caplog.text
    assert collect_rows(corpus.with_company_names_from("firm").companies) == [
        ("c1", "Acme")
    ]
    assert collect_rows(corpus.patent_relationships) == [("P1", "i1", None)]
    assert collect_rows(corpus.inventor_counts()) == [("Inventor_i1", 1)]
    assert collect_rows(corpus.company_counts()) == []


def test_row_limits_apply_before_cleaning(spark, inputs):
    limited_corpus = Corpus.open(spark, inputs).heads({"raw_patents": 3})
    assert_same_rows(limited_corpus.patents.select("title"), [("Alpha",), ("Unknown",)])


def test_incomplete_load_is_rejected_until_resumed(spark, inputs, odd_dir, tmp_path):
    corpus = Corpus.open(spark, inputs)
    model_dir = str(tmp_path)
    StoredModel.load(spark, model_dir, Corpus.open(spark, odd_dir))
    error_col = F.raise_error("made-up failure").cast("string")
    failing_df = corpus.raw("raw_assignees").withColumn(
        "raw_assignee_organization", error_col
    )
    with pytest.raises(Exception, match="made-up failure"):
        StoredModel.load(
            spark, model_dir, corpus.with_raw(raw_assignees=failing_df), "Monday 03:00"
        )
    with pytest.raises(IncompleteLoadError):
        StoredModel(spark, model_dir)

    committed_files = set((tmp_path / "patents").glob("part-*"))
    model = StoredModel.load(spark, model_dir, corpus, "Monday 03:00")
    assert set((tmp_path / "patents").glob("part-*")) == committed_files
    for name, expected_df in corpus.tables().items():
        assert_same_rows(model.tables()[name], expected_df)


def test_sql_reads_stored_tables_by_name(spark, finished):
    statement = """
        -- Patents per company; {braces} and a final semicolon are harmless.
        WITH owned AS (SELECT DISTINCT patent_id, company_id FROM patent_relationships)
        SELECT name, count(*) FROM owned JOIN companies USING (company_id) GROUP BY 1 ORDER BY 2;
    """
    result_df = run_sql(spark, open_model(spark, str(finished[0])), statement)
    assert collect_rows(result_df) == [("Unknown", 1), ("Birch", 2), ("Acme", 3)]


@pytest.mark.parametrize(
    "statement, mention",
    [
        ("EXPLAIN SELECT title FROM patents", "FileScan"),
        ("-- What is there?\n describe patents", "filing_date"),
        ("/* all */ SHOW TABLES", "patent_relationships"),
        ("SHOW COLUMNS IN companies", "company_id"),
    ],
)
def test_sql_allows_explain_describe_and_show(spark, finished, statement, mention):
    assert mention in str(
        run_sql(spark, open_model(spark, str(finished[0])), statement).collect()
    )


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW patents",
        "INSERT OVERWRITE companies SELECT 'c', 'n'",
        "WITH t AS (SELECT 'c', 'n') INSERT INTO companies SELECT * FROM t",
        "SHOW TABLES; DROP VIEW patents",
        "/* /* */ SHOW */ DROP VIEW patents",
        "SELECT 1; DROP VIEW patents",
    ],
)
def test_sql_rejects_write_statements(spark, finished, statement):
    model = open_model(spark, str(finished[0]))
    with pytest.raises(ParseException):
        run_sql(spark, model, statement)
    assert model.companies.count() == 3


def test_cli_end_to_end(spark, inputs, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    raw_dir = str(tmp_path / "raw")
    main(["batch", inputs, output_dir, "--null-token", "NA"])
    assert "Öst" in capsys.readouterr().out
    countries = read_csv_rows(tmp_path / "out/country_trends.csv")
    assert countries == [["country", "patent_count"], ["US", "2"]]

    main(["sql", output_dir, "SELECT max(title) AS last_title FROM patents"])
    assert "Zeta" in capsys.readouterr().out

    main(["dashboard", output_dir, "--rows", "100"])
    assert "inventor_donut" in capsys.readouterr().out

    main(["convert", inputs, raw_dir])
    main(["query", "top_companies", raw_dir, "--set", "n=1", "--save", str(tmp_path)])
    assert read_csv_rows(tmp_path / "top_companies") == [
        ["name", "patent_count"],
        ["Acme", "3"],
    ]


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["load", str(tmp_path), str(tmp_path / "out")])
    assert exc_info.value.code == 1 and "g_patent.tsv" in capsys.readouterr().err


def test_cli_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "top_inventors [n=10]" in capsys.readouterr().out
