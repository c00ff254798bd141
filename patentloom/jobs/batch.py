"""End-to-end batch job that builds the model tables, clean exports and reports from raw inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.jobs.exports import build_clean_exports
from patentloom.jobs.outputs import Outputs
from patentloom.jobs.reports import publish_reports
from patentloom.model.corpus import Corpus
from patentloom.model.stored import StoredModel
from patentloom.operators.frames import union_with_label
from patentloom.sources.inputs import REQUIRED_INPUTS, TSV_FILES

TABLES = "tables"


def open_model(spark: SparkSession, output_dir: str) -> StoredModel:
    """Open the four model tables stored under `output_dir`."""
    return StoredModel(spark, f"{output_dir}/{TABLES}")


def load_model(
    spark: SparkSession,
    source: Corpus | str,
    output_dir: str,
    load_id: str | None = None,
) -> StoredModel:
    """Clean the four required inputs from a corpus or directory and create or replace the tables."""
    corpus = _resolve_corpus(spark, source)
    # Opening a text file triggers a Spark job, so open the four inputs concurrently.
    run_concurrently(spark, [partial(corpus.raw, table) for table in REQUIRED_INPUTS])
    return StoredModel.load(spark, f"{output_dir}/{TABLES}", corpus, load_id)


def run_batch(
    spark: SparkSession,
    source: Corpus | str,
    output_dir: str,
    load_id: str | None = None,
) -> DataFrame:
    """Rebuild all outputs from a corpus or directory, read them back and return (output, row_count).

    The run fails before writing if any input is malformed, or if the patent, inventor, assignee or
    location input is missing. A missing classification input only skips its report. The raw text
    is cleaned once, and everything else is derived from the stored tables.
    """
    corpus = _resolve_corpus(spark, source)
    outputs = Outputs(spark, output_dir)
    run_concurrently(spark, [partial(corpus.optional, table) for table in TSV_FILES])
    model = load_model(spark, corpus, output_dir, load_id)
    exports = build_clean_exports(model)
    actions = [
        partial(outputs.publish, exports),
        partial(publish_reports, model, corpus, outputs),
    ]
    _, reports = run_concurrently(spark, actions)
    output_dfs = model.tables() | {
        name: outputs.read(name) for name in [*exports, *reports]
    }
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in output_dfs.items()
    }
    return union_with_label("output", counts)


def _resolve_corpus(spark: SparkSession, source: Corpus | str) -> Corpus:
    return source if isinstance(source, Corpus) else Corpus.open(spark, source)
