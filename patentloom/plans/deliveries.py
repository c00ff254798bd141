"""Read and clean delivered files whose headers differ from one file to the next."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.fields import LineLayout
from patentloom.model import cleaning
from patentloom.model.corpus import Corpus
from patentloom.sources.deliveries import extract_file_headers, parse_loadable_lines
from patentloom.sources.inputs import read_input

log = logging.getLogger(__name__)


def scan_tsv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid line and header field, with the value as a raw string.

    The first line of each file is its header. Short lines are padded with nulls. Lines that are
    empty, badly quoted or have extra fields are skipped, as are files with an unparseable header.
    """
    lines = parse_loadable_lines(read_input(spark, data_dir, "delivery_lines"))
    return lines.select(
        "*", F.posexplode("header").alias("index", "column_name")
    ).select(
        "line_no",
        (F.col("index") + 1).alias("field_no"),
        "file_name",
        "column_name",
        F.get("fields", "index").alias("value"),
    )


def conform_patent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patent table from `patent_*` files, handling renamed or missing columns.

    If the title column is missing, the patent ID is used as the title. If the date column is
    missing, the year defaults to 2020.
    """
    lines = parse_loadable_lines(_lines_of(spark, data_dir, "patent_"))
    return cleaning.build_patent_table(cleaning.patent_records(lines, LineLayout()))


def conform_inventor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventor table from `inventor_*` files, handling missing columns.

    The ID, name and location columns are optional. The ID falls back to the first column, and the
    name falls back to the ID unless the file has both name columns.
    """
    lines = parse_loadable_lines(_lines_of(spark, data_dir, "inventor_"))
    records = cleaning.inventor_records(lines, LineLayout())
    return cleaning.build_inventor_table(records, Corpus.open(spark, data_dir).places)


def conform_assignee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company table from `assignee_*` files.

    The ID and name columns are resolved by header, then by position. A warning is logged if a name
    column is resolved by position.
    """
    lines = _lines_of(spark, data_dir, "assignee_")
    _warn_on_positional_names(lines)
    records = cleaning.assignee_records(parse_loadable_lines(lines), LineLayout())
    return cleaning.build_company_table(records)


def _lines_of(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_input(spark, data_dir, "delivery_lines").where(
        F.col("file_name").startswith(prefix)
    )


def _warn_on_positional_names(lines: DataFrame) -> None:
    """Warn if the company name falls back to the second column, a guess that needs review."""
    by_header = LineLayout().find(*cleaning.COMPANY_NAME_HEADERS)
    by_position = LineLayout().find(cleaning.COMPANY_NAME_POSITION)
    fallback_files = extract_file_headers(lines).where(
        by_header.isNull() & by_position.isNotNull()
    )
    file_count, example = fallback_files.agg(F.count("*"), F.min("file_name")).first()
    if file_count:
        log.warning(
            "Company name taken by position in %d file(s), such as %s.",
            file_count,
            example,
        )
