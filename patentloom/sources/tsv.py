"""Read TSV input files as string columns, with rows numbered in file order."""

import csv
from dataclasses import dataclass
from functools import partial
from typing import NoReturn
from urllib import parse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.functions.fields import (
    closes_quote,
    split_raw_fields,
    opens_quote,
    stays_in_quote,
    unquote,
)
from patentloom.operators.joins import (
    adaptive_broadcast_join,
    materialize_for_join,
    skew_join,
)
from patentloom.sources.line_breaks import find_multiline_fragments
from patentloom.sources.scratch import materialize_with_metrics

# A line number uses 30 bits for the file split and 33 for Spark's row counter within a task.
_SPLIT_SLOTS = 2**30
_ROW_BITS = 33


class MalformedInputError(ValueError):
    """Raised when a line cannot be parsed. Line numbers are 1-based and include the header."""

    def __init__(self, file: str, line: int, reason: str):
        super().__init__(f"{file}, line {line}: {reason}")
        self.file = file
        self.line = line
        self.reason = reason


@dataclass(frozen=True)
class TsvFormat:
    """Options for reading TSV files.

    Attributes:
        null_tokens: Strings to read as null, in addition to empty fields. Empty by default, because
            'NA' is a valid country code and 'Null' is a valid surname.
    """

    null_tokens: tuple[str, ...] = ()


DEFAULT_FORMAT = TsvFormat()


def read_tsv(
    spark: SparkSession, path: str, tsv_format: TsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read a TSV file, or a directory of part files with the same header, as string columns.

    Parsing rules do not depend on input size. A record ends at the first LF or CRLF outside quotes.
    Empty lines are skipped and missing fields are null. Invalid quoting, unterminated quotes, extra
    fields and mismatched part file headers raise `MalformedInputError` eagerly, so records are
    never silently dropped.

    The added `line_no` is unique and increases in file order, with part files sorted by name. It
    is not consecutive, which lets each task number its rows without a shuffle. The input is parsed
    once, in parallel, into a scratch table. Only the lines of multiline records are shuffled.
    """
    scan_df = spark.read.text(path, lineSep="\n")
    first_row = scan_df.first()
    if first_row is None:
        return spark.range(0).toDF("line_no")
    header = first_row.value.removesuffix("\r")
    names = _resolve_column_names(next(csv.reader([header], delimiter="\t")) or [""])
    fields = [f"field_{index}" for index in range(len(names))]

    lines, metrics = materialize_with_metrics(
        _parse_lines(with_line_numbers(scan_df), header, fields),
        openings=F.count_if("opens"),
        faults=F.count("fault"),
    )
    error_count = metrics["faults"]
    if metrics["openings"]:
        steps = [
            partial(_drop_headers, lines),
            partial(_reassemble_multiline_records, lines, fields),
        ]
        data_lines, (fragment_keys, reassembled, error_delta) = run_concurrently(
            spark, steps
        )
        records = (
            data_lines.join(fragment_keys, "line_no", "left_anti")
            .select(reassembled.columns)
            .union(reassembled)
        )
        error_count += error_delta
    else:
        records = _drop_headers(lines)
    if error_count:
        _raise_on_malformed_records(records, lines)
    null_tokens = tsv_format.null_tokens
    values = [F.when(~F.col(name).isin(*null_tokens), F.col(name)) for name in fields]
    return (
        records.where(~F.col("is_empty"))
        .select("line_no", *values)
        .toDF("line_no", *names)
    )


def position_in_file(metadata: Column, file_count: int = 1) -> Column:
    """Return a position that increases in file order, from the split's slot and task's row counter.

    It must be selected directly from the scan whose `_metadata` column is given. Slots are divided
    evenly among `file_count` files so that the files can be numbered sequentially.
    """
    slots_per_file = _SPLIT_SLOTS // file_count
    start = metadata["file_block_start"]
    size = metadata["file_size"]
    end = start + metadata["file_block_length"]
    slot = F.floor(start / size * slots_per_file)
    next_slot = F.floor(end / size * slots_per_file)
    error = F.raise_error(
        "Too many file splits; raise spark.sql.files.maxPartitionBytes."
    )
    unique_slot = F.when(slot < next_slot, slot).otherwise(error)
    return (
        F.shiftleft(unique_slot, _ROW_BITS)
        + F.monotonically_increasing_id() % 2**_ROW_BITS
    )


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add `line_no` and the source `_file` path to each row of a file scan."""
    # For URIs without a host, `inputFiles` returns file:///a while `_metadata` returns file:/a.
    files = sorted(uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles())
    metadata = F.col("_metadata")
    numbered = scan_df.withColumns(
        {
            "_file": metadata["file_path"],
            "line_no": position_in_file(metadata, len(files) or 1),
        }
    )
    if len(files) <= 1:
        return numbered
    stride = (_SPLIT_SLOTS // len(files)) << _ROW_BITS
    offsets = pa.table(
        {"_file": files, "_start": [index * stride for index in range(len(files))]}
    )
    # Without the hint, a session with auto-broadcast disabled would sort each file in one task.
    joined = numbered.join(
        F.broadcast(numbered.sparkSession.createDataFrame(offsets)), "_file", "left"
    )
    offset = F.coalesce(
        "_start", F.raise_error(F.concat("_file", F.lit(" was not listed.")))
    )
    return joined.withColumn("line_no", offset + F.col("line_no")).drop("_start")


def _resolve_column_names(headers: list[str]) -> list[str]:
    """Return column names, replacing empty, duplicate or reserved headers with `_c<index>`."""
    names, seen = [], {"", "line_no"}
    for index, header in enumerate(headers):
        names.append(f"_c{index}" if header.lower() in seen else header)
        seen.add(header.lower())
    return names


def _parse_records(df: DataFrame, fields: list[str]) -> DataFrame:
    """Parse each `value` as a full record, adding its fields, `is_empty` and a `fault` message."""
    value, tokens = F.col("value"), F.col("tokens")
    record = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    has_extra_fields = F.size(tokens) > len(fields)
    error = F.when(tokens.isNull(), "bad quoting").when(
        has_extra_fields, "surplus fields"
    )
    return (
        df.withColumn("record", record)
        .withColumn("tokens", split_raw_fields(F.col("record")))
        .select(
            "*",
            (F.col("record") == "").alias("is_empty"),
            error.alias("fault"),
            *[
                unquote(F.get(tokens, index)).alias(name)
                for index, name in enumerate(fields)
            ],
        )
    )


def _parse_lines(lines: DataFrame, header: str, fields: list[str]) -> DataFrame:
    """Parse each line as a record, adding the columns needed to reassemble multiline records.

    The raw `text` is kept only for possible fragments that cannot be rebuilt from their fields.
    """
    value, opens, closes, stays = map(F.col, ("value", "opens", "closes", "stays"))
    quote_flags = {
        "opens": opens_quote(value),
        "closes": closes_quote(value),
        "stays": stays_in_quote(value),
    }
    is_reconstructible = ~value.contains('"') & (F.size("tokens") == len(fields))
    return _parse_records(lines.withColumns(quote_flags), fields).select(
        "line_no",
        "_file",
        "is_empty",
        "fault",
        *fields,
        *quote_flags,
        (F.col("record") == header).alias("is_header"),
        value.endswith("\r").alias("has_return"),
        F.when(~is_reconstructible & (opens | closes | stays), value).alias("text"),
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each part file, raising if it does not match the header."""
    line_no = F.col("line_no")
    is_header = F.col("is_header")
    first_lines = lines.groupBy("_file").agg(
        F.min(line_no).alias("line_no"),
        F.min(F.when(is_header, line_no)).alias("first_header"),
        F.count_if(is_header).alias("headers"),
    )
    mismatch_line = F.when(~line_no.eqNullSafe(F.col("first_header")), line_no)
    first_mismatch, max_headers = first_lines.agg(
        F.min(mismatch_line), F.max("headers")
    ).first()
    if first_mismatch is not None:
        _raise_malformed_input(
            lines, first_mismatch, "another header than in the other parts"
        )
    if max_headers == 1:
        return lines.where(~is_header)
    return adaptive_broadcast_join(
        lines, first_lines.select(line_no), "line_no", "left_anti"
    )


def _reassemble_multiline_records(
    lines: DataFrame, fields: list[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the fragment keys, the reassembled records and the net change in the error count.

    A record's fragments are collected only after an aggregation confirms that its quotes close
    properly. A stray quote therefore yields one error and does not pull the rest of the file into
    a single task.
    """
    fragment_keys, _ = materialize_for_join(
        find_multiline_fragments(lines, F.shiftright("line_no", _ROW_BITS))
    )
    rebuilt = F.concat_ws("\t", *[F.coalesce(name, F.lit("")) for name in fields])
    text = F.coalesce(
        "text", F.concat(rebuilt, F.when(F.col("has_return"), "\r").otherwise(""))
    )
    is_first = F.col("line_no") == F.col("start")
    fragments = lines.join(fragment_keys, "line_no")
    is_valid = is_first | F.col("stays") | F.col("closes")
    ends_record = ~is_first & F.col("closes")
    record_checks = fragments.groupBy("start").agg(
        (F.bool_and(is_valid) & F.bool_or(ends_record)).alias("is_sound"),
        F.count("fault").alias("excused"),
    )
    fragment = F.when(F.col("is_sound"), F.struct("line_no", text.alias("text")))
    record_text = F.array_join(
        F.sort_array(F.collect_list(fragment))["text"], "\n"
    ).alias("value")
    joined = (
        skew_join(fragments, record_checks, "start")
        .groupBy(record_checks.columns)
        .agg(record_text)
    )

    error = F.when(F.col("is_sound"), F.col("fault")).otherwise("a quote is left open")
    columns = [
        F.col("start").alias("line_no"),
        "is_empty",
        error.alias("fault"),
        *fields,
    ]
    reassembled, metrics = materialize_with_metrics(
        _parse_records(joined, fields).select(*columns, "excused"),
        new=F.count("fault"),
        excused=F.sum("excused"),
    )
    return (
        fragment_keys,
        reassembled.drop("excused"),
        int(metrics["new"] - metrics["excused"]),
    )


def _raise_on_malformed_records(records: DataFrame, lines: DataFrame) -> None:
    """Raise `MalformedInputError` for the first record with a non-null `fault`, if any."""
    errors = records.where(F.isnotnull("fault")).select("line_no", "fault")
    if first_error := errors.orderBy("line_no").first():
        _raise_malformed_input(lines, *first_error)


def _raise_malformed_input(lines: DataFrame, line_no: int, reason: str) -> NoReturn:
    lines_by_file = lines.where(F.col("line_no") <= line_no).groupBy("_file")
    file, line, _ = (
        lines_by_file.agg(F.count("*"), F.max("line_no")).orderBy(-3).first()
    )
    raise MalformedInputError(parse.unquote(file), line, reason)
