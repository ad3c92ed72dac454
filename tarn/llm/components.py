"""Distributed connected components for graphs too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., 2014) link each node to successively smaller neighbours
and converge in a polylogarithmic number of rounds. Between rounds, each task contracts the edges in its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.storage.work import materialize

EDGE_SCHEMA = "node long, root long"
EDGE_BATCH_SIZE = 500_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edges` must match `EDGE_SCHEMA`. Root nodes have no row of their own in the result.
    """

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
            edges_at_once,
        )

    while True:
        edges = materialize(edges.distinct().mapInArrow(contract, EDGE_SCHEMA), "edges")
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(materialize(_large_star(edges), "edges"))


def contract_edges(
    edges: Iterable[tuple[np.ndarray, ...]], batch_size: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Contract each batch of about `batch_size` edges into a minimal star forest with the same connectivity."""
    buffer, edge_count = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        edge_count += len(endpoints[0])
        if edge_count >= batch_size:
            yield _build_stars(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_stars(np.hstack(buffer))


def _build_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    assignments = edges.union(edges.selectExpr("root AS node", "root"))
    return (
        assignments.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    # Reading both sides back from storage forces fresh shuffles, so AQE can split the skewed partition of a large star.
    with_min_root = edges.join(materialize(min_roots, "roots"), "root", "left")
    return with_min_root.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "roots"
    )
    return edges.join(min_roots, "node").selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
