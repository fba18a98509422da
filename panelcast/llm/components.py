"""Distributed connected components for graphs that need not fit in a single task.

Each task contracts its local edges into stars rooted at their smallest nodes. A shuffle groups each
node's roots for the next contraction, and a join reassigns whole stars to their root's root. These
are the small-star and large-star steps of Kiveris et al. (2014), so the number of iterations is
logarithmic in the component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, explode, sort_array

from panelcast.llm.batches import sizes_of, slice_by_size
from panelcast.llm.tables import materialize_intermediate
from panelcast.operators.tasks import Batches, map_batches


def connected_components(links: DataFrame, links_at_once: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` holds adjacency lists with columns ``node`` and ``neighbours``. Nodes are longs and
    may appear in multiple rows. Root nodes get no output row. Each task buffers about
    ``links_at_once`` edges at a time.
    """
    stars = _contract_edges(links, links_at_once)
    while True:
        roots_by_node = stars.groupBy("node").agg(
            collect_set("root").alias("neighbours")
        )
        stars = materialize_intermediate(
            _contract_edges(roots_by_node, links_at_once), "stars"
        )
        assignments = stars.select(explode(array("node", "root")).alias("node"), "root")
        conflicts = materialize_intermediate(
            assignments.groupBy("node")
            .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"))
            .filter("lowest < highest")
            .select(col("node").alias("root"), "lowest"),
            "disputed-nodes",
        )
        if conflicts.isEmpty():
            return stars.distinct()
        joined = stars.join(conflicts.hint("merge"), "root", "left")
        stars = joined.select("node", coalesce("lowest", "root").alias("root"))


def _contract_edges(links: DataFrame, links_at_once: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        return map(_build_star_edges, _iter_edge_chunks(batches, links_at_once))

    # A retried task must produce the same chunks, as its earlier output may already be in use.
    adjacency = links.select("node", sort_array("neighbours").alias("neighbours"))
    return map_batches(
        adjacency.sortWithinPartitions(*adjacency.columns),
        contract_partition,
        "node long, root long",
    )


def _iter_edge_chunks(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        sizes = sizes_of(batch["neighbours"])
        for row_slice in slice_by_size(sizes, chunk_size):
            nodes = np.repeat(batch["node"][row_slice].to_numpy(), sizes[row_slice])
            buffer.append(
                np.stack([nodes, batch["neighbours"][row_slice].flatten().to_numpy()])
            )
            n_buffered += len(nodes)
            if n_buffered >= chunk_size:
                yield np.hstack(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _build_star_edges(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
