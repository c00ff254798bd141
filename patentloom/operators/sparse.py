"""Iterative sparse matrix-vector multiplication, with both operands stored as blocks of arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.partitions import Partitioner

Vectors = dict[str, np.ndarray]

# Maps a block's (received values, state vectors) to its (outgoing values, new state vectors).
BlockUpdate = Callable[[np.ndarray, Vectors], tuple[np.ndarray, Vectors]]

# Edges are sorted by receiver, and `incoming` holds each receiver's edge count. Receivers are
# sorted by destination block, starting at `offsets`, and delta-encoded within each destination
# block for better compression.
_BLOCK_SCHEMA = """
    block int, nodes array<long>, source array<int>, weight array<int>, incoming array<int>,
    receivers array<long>, destinations array<int>, offsets array<int>
"""
_PRODUCT_SCHEMA = "block int, name string, to array<long>, amounts array<double>"


class SparseBlockMatrix:
    """A matrix of integer-weighted (node, to, weight) edges, cached as one row per source block.

    Edges are deduplicated and are never shuffled once packed. A *product* is a DataFrame with one
    row per (source block, destination block) pair, holding the summed contributions to the
    destination's nodes, plus one row for each named state vector of a block.

    The UDFs are closures, so this package does not need to be installed on the executors.
    """

    def __init__(
        self,
        edges: DataFrame,
        get_block_id: Callable[[str], Column],
        partitioner: Partitioner,
    ):
        def pack_block(block_edges: pa.Table) -> pa.Table:
            nodes, source_idx = np.unique(
                block_edges["node"].to_numpy(), return_inverse=True
            )
            receivers, first_idx, target_idx = np.unique(
                block_edges["to"].to_numpy(), return_index=True, return_inverse=True
            )
            receiver_blocks = block_edges["to_block"].to_numpy()[first_idx]
            order = np.argsort(receiver_blocks, kind="stable")
            destinations, starts = np.unique(receiver_blocks[order], return_index=True)
            deltas = np.diff(receivers[order], prepend=0)
            deltas[starts] = receivers[order][starts]
            edge_order = np.argsort(
                np.argsort(order)[target_idx] * len(nodes) + source_idx
            )
            arrays = {
                "nodes": nodes,
                "source": source_idx[edge_order].astype(np.int32),
                "weight": block_edges["weight"].to_numpy()[edge_order].astype(np.int32),
                "incoming": np.bincount(target_idx)[order].astype(np.int32),
                "receivers": deltas,
                "destinations": destinations,
                "offsets": np.append(starts, len(order)).astype(np.int32),
            }
            lists = {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
            return pa.table({"block": block_edges["block"][:1], **lists})

        with_blocks = edges.withColumns(
            {"block": get_block_id("node"), "to_block": get_block_id("to")}
        )
        packed = (
            partitioner.by(with_blocks, "block")
            .distinct()
            .groupBy("block")
            .applyInArrow(pack_block, _BLOCK_SCHEMA)
        )
        self._parts = partitioner
        self._blocks = partitioner.keep(packed, "block")

    def zero(self) -> DataFrame:
        """Return the product that represents the zero vector."""
        empty = F.struct("block", F.lit(None), F.array(), F.array()).cast(
            f"struct<{_PRODUCT_SCHEMA}>"
        )
        return self._blocks.select(F.inline(F.array(empty)))

    def multiply(self, product: DataFrame, update: BlockUpdate) -> DataFrame:
        """Apply `update` to a previous product and multiply this matrix by the resulting vector."""

        def multiply_block(rows: pa.Table, block: pa.Table) -> pa.Table:
            matrix = {
                name: block[name][0].values.to_numpy()
                for name in block.column_names[1:]
            }
            messages = rows.filter(rows["name"].is_null())
            state = rows.filter(rows["name"].is_valid())
            received = np.zeros(len(matrix["nodes"]))
            for deltas, amounts in zip(messages["to"], messages["amounts"]):
                indices = np.searchsorted(
                    matrix["nodes"], deltas.values.to_numpy().cumsum()
                )
                received[indices] += amounts.values.to_numpy()
            arrays = [vector.values.to_numpy() for vector in state["amounts"]]
            outgoing, new_state = update(
                received, dict(zip(state["name"].to_pylist(), arrays))
            )

            edge_offsets = matrix["incoming"].cumsum() - matrix["incoming"]
            sums = np.add.reduceat(
                matrix["weight"] * outgoing[matrix["source"]], edge_offsets
            )
            new_messages = {
                "block": matrix["destinations"],
                "name": pa.nulls(len(matrix["destinations"]), pa.string()),
                "to": pa.ListArray.from_arrays(matrix["offsets"], matrix["receivers"]),
                "amounts": pa.ListArray.from_arrays(matrix["offsets"], sums),
            }
            tables = [pa.table(new_messages)]
            for name, vector in new_state.items():
                row = [
                    block["block"],
                    [name],
                    pa.ListArray.from_arrays([0, len(vector)], vector),
                ]
                tables.append(pa.table(row, names=["block", "name", "amounts"]))
            return pa.concat_tables(tables, promote_options="default")

        grouped_product = self._parts.by(product, "block").groupBy("block")
        # The product is derived from the blocks, so re-alias their columns to avoid ambiguity.
        blocks = self._blocks.toDF(*self._blocks.columns).groupBy("block")
        return grouped_product.cogroup(blocks).applyInArrow(
            multiply_block, _PRODUCT_SCHEMA
        )

    def unpack(self, product: DataFrame, *names: str) -> DataFrame:
        """Explode a product's named vectors into (node, *names), with one row per source node."""
        vectors = self._blocks.select("block", F.col("nodes").alias("node"))
        for name in names:
            vector = product.where(F.col("name") == name).select("block", "amounts")
            vectors = self._parts.join(vectors, vector.toDF("block", name), "block")
        return vectors.select(F.inline(F.arrays_zip("node", *names)))
