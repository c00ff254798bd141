"""Sample the raw tables while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model.corpus import Corpus
from patentloom.operators.frames import union_with_label
from patentloom.operators.joins import semi_join
from patentloom.sources.inputs import write_inputs
from patentloom.sources.scratch import new_scratch_path

# Tables sampled by `patent_id`, each mapped to the output column for its sampled row count.
SAMPLED_TABLES = {
    "raw_patents": "patent_rows",
    "raw_inventors": "inventor_rows",
    "raw_assignees": "assignee_rows",
    "raw_cpc": "cpc_rows",
    "raw_wipo": "wipo_rows",
}

_HASH_BUCKETS = 2**32


def sample_tables(corpus: Corpus, fraction: float, seed: int) -> dict[str, DataFrame]:
    """Return about `fraction` of `raw_patents` and their related raw rows, keyed by table name.

    Sampling on a hash of `patent_id` lets every table filter during its scan, and makes the sample
    deterministic across runs and independent of row order.
    """
    bucket = F.pmod(F.xxhash64("patent_id", F.lit(seed)), F.lit(_HASH_BUCKETS))
    is_sampled = F.col("patent_id").isNotNull() & (bucket < fraction * _HASH_BUCKETS)
    sampled = {table: corpus.raw(table).where(is_sampled) for table in SAMPLED_TABLES}
    patents = sampled.pop("raw_patents")
    child_tables = {
        table: semi_join(df, patents, "patent_id") for table, df in sampled.items()
    }
    return {"raw_patents": patents, **child_tables}


def linked_patent_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of patents with all related rows, and return row counts per patent and table.

    Locations are also copied to `sample` under `output_dir`, so every query can run on the sample.
    """
    sample_dir = f"{output_dir or new_scratch_path(spark, 'sampling')}/sample"
    corpus = Corpus.open(spark, data_dir)
    tables = sample_tables(corpus, fraction, seed)
    if (locations := corpus.optional("raw_locations")) is not None:
        tables["raw_locations"] = locations
    write_inputs(spark, sample_dir, tables)

    sample = Corpus.open(spark, sample_dir)
    patent_ids_by_table = {
        table: sample.raw(table).select("patent_id") for table in SAMPLED_TABLES
    }
    count_exprs = [
        F.count_if(F.col("table") == table).alias(name)
        for table, name in SAMPLED_TABLES.items()
    ]
    return (
        union_with_label("table", patent_ids_by_table)
        .groupBy("patent_id")
        .agg(*count_exprs)
    )
