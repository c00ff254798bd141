"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark creates this file in an output directory once all part files are committed.
COMMIT_MARKER = "_SUCCESS"

# Write options that enable the marker even on a cluster that disables it by default.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the commit marker of a completed Spark write."""
    return exists(spark, f"{directory}/{COMMIT_MARKER}")


def list_entry_suffixes(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """List the suffixes of entry names starting with `prefix`; empty if `directory` is missing."""
    file_system, pattern = resolve_hadoop_path(spark, f"{directory}/{prefix}*")
    entries = file_system.globStatus(pattern) or []
    return [entry.getPath().getName().removeprefix(prefix) for entry in entries]


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Create or overwrite a single small UTF-8 file."""
    content = "".join(f"{line}\n" for line in lines).encode()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_total_bytes(spark: SparkSession, uris: list[str]) -> int:
    """Return the total size in bytes of the files listed by `DataFrame.inputFiles`."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    uri_cls = jvm.java.net.URI
    paths = (path_cls(uri_cls(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
