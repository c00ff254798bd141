"""Read and write published CSV, JSON and Parquet outputs so that all values round-trip unchanged.

Tables are written as directories of part files, as is usual with Spark, and small reports as single
files. All writes overwrite existing output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.sources.folders import COMMIT_MARKER_OPTIONS, write_lines

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as "". The reader distinguishes them only if
# `nullValue` is set to something else; Unicode noncharacters are reserved for such internal use.
_NULL_TOKEN = "\ufdd0null\ufdd0"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers, escaping quotes by doubling. Sort order is preserved."""
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)


def write_csv_file(report: DataFrame, path: str) -> None:
    """Collect a small report and write it as a single file in the same format as `write_csv`."""
    options = {name: str(value) for name, value in _CSV_DIALECT.items()}
    records = report.select(F.to_csv(F.struct(*report.columns), options)).collect()
    write_lines(
        report.sparkSession, path, [",".join(report.columns), *(r[0] for r in records)]
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a published CSV file or directory."""
    first_row = spark.read.text(path).first()
    return first_row.value.split(",") if first_row else []


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by `write_csv`, failing on any record that does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.options(multiLine=True, nullValue=_NULL_TOKEN, mode="FAILFAST").csv(
        path
    )


def with_file_position(report: DataFrame) -> DataFrame:
    """Add a 1-based `position` in file order to a small report taken directly from `read_csv`."""
    with_sort_key = report.select(
        F.struct("_metadata.file_name", F.monotonically_increasing_id()).alias(
            "position"
        ),
        "*",
    )
    return with_sort_key.withColumn(
        "position", F.row_number().over(Window.orderBy("position"))
    )


def read_csv_records(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read a small CSV file as (position, fields), with string fields. The header is position 0."""
    names = [f"field_{index}" for index in range(num_columns)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in names))
    options = _CSV_DIALECT | {"header": False, "multiLine": True}
    records = with_file_position(reader.options(**options).csv(path))
    fields = F.array(*[F.coalesce(name, F.lit("")) for name in names])
    return records.select(F.col("position") - 1, fields).toDF("position", "fields")


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines with keys in column order, including null fields."""
    rows.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_json_file(document: DataFrame, path: str) -> None:
    """Write a single-row DataFrame to one file as a JSON object."""
    json_col = F.to_json(F.struct(*document.columns), {"ignoreNullFields": "false"})
    write_lines(document.sparkSession, path, document.select(json_col).first())


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON written by `write_json`, failing on any record that does not match the schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from it."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **COMMIT_MARKER_OPTIONS
    )
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
