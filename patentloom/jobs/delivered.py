"""Load the four model tables from delivery files, quarantining malformed lines."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.fields import LineLayout
from patentloom.jobs.batch import TABLES
from patentloom.model import cleaning
from patentloom.model.corpus import Corpus
from patentloom.model.stored import StoredModel
from patentloom.operators.frames import union_with_label
from patentloom.operators.ordering import OrderedRows
from patentloom.sources.deliveries import (
    ERROR_STATUSES,
    LOADABLE,
    read_delivered_lines,
    parse_lines,
)
from patentloom.sources.inputs import read_input
from patentloom.sources.published import write_parquet
from patentloom.sources.scratch import materialize, new_scratch_path
from patentloom.sources.tsv import MalformedInputError


class _DeliveredCorpus(Corpus):
    """Corpus backed by parsed lines, with the record type determined by file name prefix."""

    def __init__(self, valid_lines: DataFrame, raw_locations: DataFrame):
        super().__init__({"raw_locations": raw_locations}.__getitem__)
        self._loadable = valid_lines

    @cached_property
    def patent_records(self) -> DataFrame:
        return cleaning.patent_records(self._lines_of("patent_"), LineLayout())

    @cached_property
    def inventor_records(self) -> DataFrame:
        return cleaning.inventor_records(self._lines_of("inventor_"), LineLayout())

    @cached_property
    def assignee_records(self) -> DataFrame:
        return cleaning.assignee_records(self._lines_of("assignee_"), LineLayout())

    def _lines_of(self, prefix: str) -> DataFrame:
        return self._loadable.where(F.col("file_name").startswith(prefix))

    def _names_patents(self, table: str) -> bool:
        return True


def load_deliveries(
    spark: SparkSession,
    source: DataFrame | str,
    raw_locations: DataFrame,
    output_dir: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the four model tables and `rejected_lines` in `output_dir`, and return all five.

    Each line is one record and is validated independently. The first record for an ID is chosen by
    file name, then line number. Rejected lines are stored verbatim with their file name, line
    number (the header is line 1) and rejection reason.

    Args:
        source: A directory of files named `patent_*`, `inventor_*` and `assignee_*`, or a
            DataFrame of their lines with columns (line_no, file_name, line_text).
        strict: Raise `MalformedInputError` for the first malformed line, before writing anything.
    """
    lines = read_delivered_lines(spark, source) if isinstance(source, str) else source
    ordered = OrderedRows.of(lines, ["line_no"], ["file_name"])
    numbered = ordered.annotate(running_sum={"file_line": F.lit(1)}).numbered("line_no")
    parsed = materialize(parse_lines(numbered))
    rejected = parsed.where(F.col("status").isin(*ERROR_STATUSES)).select(
        "file_name", "file_line", F.col("status").alias("reason"), "line_text"
    )
    if strict and (first_error := rejected.orderBy("file_name", "file_line").first()):
        raise MalformedInputError(
            first_error.file_name, first_error.file_line, first_error.reason
        )
    corpus = _DeliveredCorpus(parsed.where(F.col("status") == LOADABLE), raw_locations)
    model = StoredModel.load(spark, f"{output_dir}/{TABLES}", corpus)
    stored_rejects = write_parquet(rejected, f"{output_dir}/rejected_lines")
    return model.tables() | {"rejected_lines": stored_rejects}


def load_with_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the model tables from delivery lines and return their union with the rejected lines."""
    lines = read_input(spark, data_dir, "delivery_lines")
    locations = read_input(spark, data_dir, "raw_locations")
    tables = load_deliveries(
        spark, lines, locations, output_dir or new_scratch_path(spark, "load"), strict
    )
    combined = union_with_label("table_name", tables)
    leading_cols = ["table_name", "patent_id", "inventor_id", "company_id"]
    return combined.select(*leading_cols, *combined.drop(*leading_cols).columns)
