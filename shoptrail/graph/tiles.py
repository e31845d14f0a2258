"""A tiled adjacency matrix for repeated sparse matrix-vector multiplication.

Nodes are hash-partitioned into chunks, and chunks are assigned round-robin to a few blocks. A tile
holds the edges from one chunk to one block, and vectors are split into bands of dimensions. Each task
streams one block's tiles, multiplies them by one band, and keeps only the running sums in memory.
A vector is therefore shuffled once per block instead of once per edge.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from shoptrail.operators.skew import compute_memory_bounded_partitions
from shoptrail.sources.workspace import materialize

BAND_AXES = 4
# At this many nodes per block, the sums for one band take 256 MiB.
_BLOCK_NODES = 2**23


class TiledGraph:
    """A graph of edges (node, target, weight) in which every row of `nodes` occurs as both `node` and `target`.

    Vectors are rows of (chunk, band, sums), holding the band's dimensions for each node in the chunk,
    ordered by node id. Rows with the same chunk and band are additive, so results do not depend on
    which task processes a tile.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, dimensions: int):
        self._chunks = compute_memory_bounded_partitions(
            edges.sparkSession, edges.count()
        )
        self._nodes = nodes.withColumn("chunk", self._chunk_of("node"))
        members = self._nodes.groupBy("chunk").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        members = materialize(members, "chunks")
        num_nodes, self._width = (
            n or 0
            for n in members.selectExpr("sum(size(nodes))", "max(size(nodes))").first()
        )
        self._blocks = max(2, -(-num_nodes // _BLOCK_NODES))
        self._dimensions = dimensions
        self._bands = -(-dimensions // BAND_AXES)
        bands = explode(lit(list(range(self._bands))))
        # The sorted `nodes` of each chunk, replicated per band.
        self.members = members.withColumn("band", bands)
        self._tiles = self._dealt(
            materialize(self._cut(edges), "tiles").withColumn("band", bands)
        ).drop("band")

    def spread(self, vectors: DataFrame, sums: Column, damping: float) -> DataFrame:
        """Compute the weighted sum of each node's neighbour vectors.

        Each vector is first divided by its own node's weighted degree raised to the power `damping`.
        `sums` is the expression for the values in a row of `vectors`. It is evaluated after the shuffle.
        """
        num_chunks = self._chunks
        num_blocks = self._blocks
        max_chunk_size = self._width

        def multiply_tiles(batches):
            rows = (row for batch in batches for row in zip(*batch.columns))
            for cell, tiles in groupby(rows, lambda row: row[0].as_py()):
                band, block = divmod(cell, num_blocks)
                target_chunks = range(block, num_chunks, num_blocks)
                totals = np.zeros(len(target_chunks) * max_chunk_size * BAND_AXES)
                for _, degrees, tile, values in tiles:
                    edges = pq.ParquetFile(pa.BufferReader(tile.as_buffer())).read(
                        use_threads=False
                    )
                    source_idx, target_idx, weight = (
                        column.to_numpy() for column in edges.columns
                    )
                    values = values.values.to_numpy().reshape(-1, BAND_AXES)[
                        : len(degrees)
                    ]
                    normalized = values.T / degrees.values.to_numpy() ** damping
                    for axis, axis_values in enumerate(normalized):
                        np.add.at(
                            totals,
                            target_idx * BAND_AXES + axis,
                            axis_values[source_idx] * weight,
                        )
                for chunk, chunk_sums in zip(
                    target_chunks, totals.reshape(len(target_chunks), -1)
                ):
                    arrays = (
                        np.int32([chunk]),
                        np.int32([band]),
                        pa.ListArray.from_arrays([0, len(chunk_sums)], chunk_sums),
                    )
                    yield pa.record_batch(list(arrays), ["chunk", "band", "sums"])

        replicated = self._dealt(
            vectors.withColumn("block", explode(lit(list(range(num_blocks)))))
        )
        joined = self._tiles.join(replicated.hint("merge"), ["cell", "chunk"]).select(
            "cell", "degrees", "tile", sums
        )
        return joined.mapInArrow(
            multiply_tiles, "chunk int, band int, sums array<double>"
        )

    def with_vectors(self, vectors: DataFrame, sums: Column) -> DataFrame:
        """Return the nodes with a `vector` column assembled from all bands."""
        num_bands = self._bands
        dimensions = self._dimensions

        def assemble_vectors(nodes, band_sums):
            combined = np.zeros((len(nodes), num_bands, BAND_AXES))
            for band, values in zip(band_sums["band"].to_pylist(), band_sums["sums"]):
                combined[:, band] += values.values.to_numpy().reshape(-1, BAND_AXES)[
                    : len(nodes)
                ]
            values = combined.reshape(len(nodes), num_bands * BAND_AXES)[
                :, :dimensions
            ].ravel()
            vector_array = pa.ListArray.from_arrays(
                np.arange(len(nodes) + 1, dtype=np.int32) * dimensions, values
            )
            return nodes.sort_by("node").append_column("vector", vector_array)

        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in [*self._nodes.dtypes, ("vector", "array<double>")]
        )
        inputs = self._nodes, vectors.select("chunk", "band", sums.alias("sums"))
        nodes, band_sums = (
            df.repartitionById(self._chunks, "chunk").groupBy("chunk") for df in inputs
        )
        return (
            nodes.cogroup(band_sums)
            .applyInArrow(assemble_vectors, schema)
            .drop("chunk")
        )

    def _chunk_of(self, node: str) -> Column:
        return pmod(xxhash64(col(node).cast("bigint")), lit(self._chunks)).cast("int")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each `cell`, a (band, block) pair, has its own partition."""
        cells = rows.withColumn("cell", col("band") * self._blocks + col("block")).drop(
            "block"
        )
        return cells.repartitionById(self._bands * self._blocks, "cell")

    def _cut(self, edges: DataFrame) -> DataFrame:
        """Split the edges into tiles, mapping node ids to local indices: first targets, then sources."""
        num_blocks = self._blocks
        max_chunk_size = self._width

        def index_targets(group):
            chunk_offset, block = divmod(group["target_chunk"][0].as_py(), num_blocks)
            target_idx = (
                chunk_offset * max_chunk_size
                + np.unique(group["target"].to_numpy(), return_inverse=True)[1]
            )
            indexed = group.append_column(
                "place", pa.array(target_idx, pa.int32())
            ).sort_by("node")
            list_aggs = [(name, "list") for name in ("node", "place", "weight")]
            edge_lists = indexed.group_by("chunk", use_threads=False).aggregate(
                list_aggs
            )
            return edge_lists.append_column(
                "block", pa.array([block] * len(edge_lists), pa.int32())
            )

        def serialize_tiles(edge_lists):
            node, target_idx, weight = (
                pc.list_flatten(edge_lists[f"{x}_list"]).to_numpy()
                for x in ("node", "place", "weight")
            )
            edge_blocks = np.repeat(
                edge_lists["block"].to_numpy(),
                pc.list_value_length(edge_lists["node_list"]).to_numpy(),
            )
            source_idx = np.unique(node, return_inverse=True)[1]
            order = np.argsort(source_idx << 32 | target_idx)
            degrees = np.bincount(source_idx, weight)
            tiles = []
            for block in (block_ids := np.unique(edge_blocks)):
                edge_idx = order[edge_blocks[order] == block]
                tile = pa.BufferOutputStream()
                rows = pa.table(
                    {
                        "source": source_idx[edge_idx],
                        "place": target_idx[edge_idx],
                        "weight": weight[edge_idx],
                    }
                )
                pq.write_table(
                    rows,
                    tile,
                    compression="zstd",
                    use_dictionary=False,
                    use_byte_stream_split=True,
                )
                tiles.append(tile.getvalue().to_pybytes())
            chunk = edge_lists["chunk"].take([0] * len(block_ids))
            return pa.table(
                {
                    "chunk": chunk,
                    "block": block_ids,
                    "degrees": [degrees] * len(block_ids),
                    "tile": tiles,
                }
            )

        edge_list_schema = "chunk int, node_list array<bigint>, place_list array<int>, weight_list array<bigint>, block int"
        return (
            edges.selectExpr("bigint(node)", "bigint(target)", "bigint(weight)")
            .withColumn("target_chunk", self._chunk_of("target"))
            .repartitionById(self._chunks, "target_chunk")
            .withColumn("chunk", self._chunk_of("node"))
            .groupBy("target_chunk")
            .applyInArrow(index_targets, edge_list_schema)
            .repartitionById(self._chunks, "chunk")
            .groupBy("chunk")
            .applyInArrow(
                serialize_tiles,
                "chunk int, block int, degrees array<double>, tile binary",
            )
        )
