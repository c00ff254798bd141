"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patentloom.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patentloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_scratch_root(spark)}/patentloom-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all paths allocated by `new_scratch_path` within the block.

    DataFrames are lazy and may read from those paths, so results must be saved within the block.
    """
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            _delete_folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage. Unlike a checkpoint, a table also gives the planner accurate size
    statistics and allows column pruning in later steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _folder_by_table[table] = path
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize `rows` and collect named aggregate metrics in the same pass. Nulls become 0."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(rows.observe(observation, *metric_cols))
    observed = observation.get
    return table, {name: observed.get(name) or 0 for name in metrics}


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, float]:
    """Materialize `rows` and collect a single aggregate metric in the same pass."""
    table, metrics = materialize_with_metrics(rows, value=measure)
    return table, metrics["value"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the table with its row count."""
    table, count = materialize_measured(rows, F.count("*"))
    return table, int(count)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, such as those from earlier iterations.

    Only the exact objects returned by `materialize` are deleted; other DataFrames are ignored.
    """
    for table in tables:
        if path := _folder_by_table.pop(table, None):
            _delete_folder(table.sparkSession, path)


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)
