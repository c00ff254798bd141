"""Blockwise approximate nearest neighbour search by inner product, using collision-counting LSH."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm.collision_index import CollisionHashing, CollisionIndex
from patentloom.sources.scratch import materialize_counted

DEFAULT_HASHING = CollisionHashing()


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: CollisionHashing = DEFAULT_HASHING,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return (query_id, rank, <id>, score) for each query's approximate top `k`, with exact scores.

    Both inputs have an integer id and a vector. They are hash-partitioned into blocks by id, so
    duplicate vectors do not cause skew. A task indexes one block of vectors, searches it for one
    block of queries, and emits at most `k` rows per query. Neither input is broadcast.

    A query never matches its own id, ties go to the smaller id, and if there are fewer than `k`
    candidates all are returned. Only vectors of the same dimension are compared. Rows with a null
    id are dropped, as are vectors that are null, empty, zero or have a null or non-finite element.
    Rows are deduplicated by id, keeping the minimum vector. Other columns are ignored.
    """
    valid_vectors, vector_count = materialize_counted(
        _select_valid_vectors(vectors, id_column, vector_column)
    )
    valid_queries, query_count = materialize_counted(
        _select_valid_vectors(queries, id_column, vector_column)
    )
    vector_blocks = "vector_block", max(math.ceil(vector_count / block_vectors), 1)
    query_blocks = "query_block", max(math.ceil(query_count / block_queries), 1)
    schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
    )

    def search_block(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return schema.empty_table()
        query_ids, query_vectors = _as_arrays(query_table)
        index = CollisionIndex(*_as_arrays(vector_table), hashing)
        ids, scores = zip(*index.search(query_ids, query_vectors, k))
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=schema,
        )

    # The groups are small but expensive to search, so Spark must not coalesce their partitions.
    group_keys = ["length", "vector_block", "query_block"]
    num_block_pairs = vector_blocks[1] * query_blocks[1]
    num_partitions = min(
        2 * num_block_pairs, 16 * vectors.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_queries = _assign_and_replicate_blocks(
        valid_queries, query_blocks, vector_blocks
    ).repartition(num_partitions, *group_keys)
    partitioned_vectors = _assign_and_replicate_blocks(
        valid_vectors, vector_blocks, query_blocks
    ).repartition(num_partitions, *group_keys)
    candidates = (
        partitioned_queries.groupBy(group_keys)
        .cogroup(partitioned_vectors.groupBy(group_keys))
        .applyInArrow(search_block, "query_id bigint, id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_k = candidates.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one (id, vector) row for each non-null id that has a finite, non-zero vector."""
    vectors = df.select(named(id_column).cast("bigint"), named(vector_column)).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_vectors = vectors.where(F.isnotnull("id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_and_replicate_blocks(
    df: DataFrame, blocks: tuple[str, int], other_blocks: tuple[str, int]
) -> DataFrame:
    """Hash each row into one of `blocks` and replicate it across all `other_blocks`.

    Both are given as (column name, number of blocks).
    """
    return df.select(
        "*",
        F.size("vector").alias("length"),
        F.pmod(F.xxhash64("id"), blocks[1]).cast("int").alias(blocks[0]),
        F.explode(F.sequence(F.lit(0), F.lit(other_blocks[1] - 1))).alias(
            other_blocks[0]
        ),
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and a float64 vector matrix, sorted by id so task retries are deterministic."""
    sorted_table = table.sort_by("id")
    values = sorted_table["vector"].combine_chunks().flatten().to_numpy()
    return sorted_table["id"].to_numpy(), values.astype(np.float64).reshape(
        len(table), -1
    )
