"""Split delivered lines into loadable records and rejected lines quarantined for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.sources.deliveries import ERROR_STATUSES, LOADABLE, parse_lines
from patentloom.sources.inputs import read_input
from patentloom.sources.scratch import new_scratch_path


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with a rejection reason so they cannot fail a load, and return them.

    A single pass writes two partitions under `lines`: `outcome=quarantine` with the raw rejected
    lines, and `outcome=loadable` with the parsed valid lines. Headers and empty lines are dropped.
    """
    path = f"{output_dir or new_scratch_path(spark, 'quarantine')}/lines"
    lines = parse_lines(read_input(spark, data_dir, "delivery_lines"))
    is_rejected = F.col("status").isin(*ERROR_STATUSES)
    classified_lines = lines.where(is_rejected | (F.col("status") == LOADABLE)).select(
        "line_no",
        "file_name",
        F.when(is_rejected, F.col("status")).alias("reason"),
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        F.when(~is_rejected, F.col("header")).alias("header"),
        F.when(~is_rejected, F.col("fields")).alias("fields"),
        F.when(is_rejected, "quarantine").otherwise(LOADABLE).alias("outcome"),
    )
    writer = classified_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("outcome").parquet(path)
    stored_lines = spark.read.schema(classified_lines.schema).parquet(path)
    quarantined = stored_lines.where(F.col("outcome") == "quarantine")
    return quarantined.select("line_no", "file_name", "reason", "line_text")
