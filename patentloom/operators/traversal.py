"""Breadth-first search among members that share groups, without generating member pairs."""

from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from patentloom.operators.partitions import Partitioner
from patentloom.sources.scratch import materialize_counted, new_scratch_path, release


def compute_hop_distances(
    sources: DataFrame,
    memberships: DataFrame,
    group: str,
    member: str,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Return (member, hops) for every member reachable from `sources` through shared groups.

    `sources` must be distinct. Each iteration expands the frontier to its groups and then to their
    members, so the cost is linear rather than quadratic in group size. Memberships are cached
    partitioned by member and by group, so only the frontier is moved. It is broadcast if it has at
    most `broadcast_rows` memberships, and shuffled otherwise.

    Memberships of visited members are pruned whenever they become the majority, so an iteration
    never scans more than twice the remaining memberships. There is no maximum depth.
    """
    spark = memberships.sparkSession
    edges, edge_count = materialize_counted(memberships.select(group, member))
    group_count = F.count("*").over(Window.partitionBy(member))
    with Partitioner(spark, edge_count) as partitioner:
        by_member = partitioner.keep(
            partitioner.by(edges, member).withColumn("groups", group_count), member
        )
        by_group = partitioner.keep(by_member, group)
        degrees = by_member.drop(group).distinct()
        next_frontier = partitioner.join(
            partitioner.by(sources.select(member), member), degrees, member, "left"
        )
        path, reader, remaining = (
            new_scratch_path(spark, "levels"),
            spark.read.schema(next_frontier.schema),
            edge_count,
        )

        for hops in count():
            observation = Observation()
            next_frontier.observe(
                observation, F.sum("groups").alias("seats")
            ).write.parquet(f"{path}/hops={hops}")
            if not (frontier_edge_count := observation.get.get("seats")):
                break
            frontier = reader.parquet(f"{path}/hops={hops}")
            if edge_count > 2 * remaining:
                visited = reader.parquet(path).where(F.col("hops") < hops)
                previous_edges = edges
                edges, edge_count = materialize_counted(
                    partitioner.join(by_member, visited, member, "anti")
                )
                partitioner.drop(by_group, by_member)
                release(previous_edges)
                by_member, by_group = partitioner.keep(edges, member), partitioner.keep(
                    edges, group
                )
            semi_join = (
                _broadcast_semi_join
                if frontier_edge_count <= broadcast_rows
                else partitioner.having
            )
            neighbors = semi_join(
                by_group, semi_join(by_member, frontier, member), group
            ).drop(group)
            # The graph is undirected, so any visited neighbor is in one of the last two levels.
            recent_levels = reader.parquet(
                *{f"{path}/hops={max(hops - lag, 0)}" for lag in (0, 1)}
            )
            next_frontier = partitioner.join(
                partitioner.by(neighbors, member), recent_levels, member, "anti"
            ).distinct()
            remaining -= frontier_edge_count
    release(edges)
    return reader.parquet(path).select(member, F.col("hops").cast("int"))


def _broadcast_semi_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    return rows.join(F.broadcast(others), key, "left_semi")
