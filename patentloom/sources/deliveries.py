"""Parse delivered TSV files with mixed schemas, using each file's own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.fields import split_fields
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.joins import skew_join
from patentloom.sources.scratch import materialize
from patentloom.sources.tsv import position_in_file

HEADER = "header"
EMPTY = "empty"
LOADABLE = "loadable"
BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
SURPLUS_FIELDS = "surplus_fields"
ERROR_STATUSES = (BAD_HEADER, BAD_QUOTING, SURPLUS_FIELDS)


def read_delivered_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read text files as (line_no, file_name, line_text). `line_no` orders lines within a file."""
    scan_df = spark.read.text(directory, lineSep="\n")
    return materialize(
        select_lines_with_position(scan_df, F.col("value"), F.col("_metadata"))
    )


def select_lines_with_position(
    scan_df: DataFrame, text: Column, metadata: Column
) -> DataFrame:
    """Select (line_no, file_name, line_text) from a scan's text and file metadata columns."""
    # Spark encodes file names as URI paths, where a plus sign is literal rather than a space.
    file_name = F.url_decode(F.replace(metadata["file_name"], F.lit("+"), F.lit("%2B")))
    lines = scan_df.select(
        position_in_file(metadata), file_name, F.regexp_replace(text, r"\r\z", "")
    )
    return lines.toDF("line_no", "file_name", "line_text")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return (file_name, header_line_no, header) from each file's first line.

    `header` is null if the line cannot be parsed.
    """
    return keep_first_per_key(lines, "file_name").select(
        "file_name",
        F.col("line_no").alias("header_line_no"),
        split_fields(F.col("line_text")).alias("header"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `fields`, the file's `header` and a `status` to each (line_no, file_name, line_text) row.

    Lines are validated independently, so a large file is parsed in parallel and a malformed line
    never affects the next. A line with too few fields is loadable; its missing fields are null.
    """
    parsed = lines.withColumn("fields", split_fields(F.col("line_text")))
    status = (
        F.when(F.col("line_no") == F.col("header_line_no"), HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.col("header").isNull(), BAD_HEADER)
        .when(F.col("fields").isNull(), BAD_QUOTING)
        .when(F.size("fields") > F.size("header"), SURPLUS_FIELDS)
        .otherwise(LOADABLE)
    )
    # Materialized headers have a known size. If small, they are broadcast and no line is shuffled.
    with_header = skew_join(
        parsed, materialize(extract_file_headers(lines)), "file_name", "left"
    )
    return with_header.withColumn("status", status).drop("header_line_no")


def parse_loadable_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep only the data lines that are valid for their file's header."""
    return parse_lines(lines).where(F.col("status") == LOADABLE).drop("status")
