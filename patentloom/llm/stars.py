"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.sources.scratch import materialize, release


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    `input_edges` has two integer columns. Direction, duplicates, self-loops and nulls are ignored.

    Each step needs only a node's minimum neighbour, which is partially aggregated before the
    shuffle and joined back with a skew join that splits hot keys, so no task holds a full adjacency
    list. The steps alternate until the graph converges to a star forest, with no iteration limit.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = materialize(
        input_edges.select(*endpoints).where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(prev_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges, _min_neighbours(edges).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), "node")
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater").alias("hangs"), F.count("*").alias("n")
    )
    return degrees.where((F.col("hangs") == 1) & (F.col("n") > 1)).count() == 0
