"""Connected components using per-partition union-find and pointer jumping across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull

from reelscope.llm.frames import map_partitions
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.skew import lookup_join

# A single task processes this many edges in about a second, using about 100 MB.
MAX_EDGES_PER_TASK = 1_000_000


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root node ids and their roots (the smallest id in each component)."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(ids))
    return ids[is_non_root], ids[parent[is_non_root]]


def _find_partition_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    if edge_batches := list(batches):
        yield find_roots(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
        )


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    return materialize_to_storage(
        map_partitions(edges, _find_partition_roots, "node long, root long")
    )


def find_component_roots(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` of an edge list to ``root``, the smallest id in its component.

    Up to ``max_edges_per_task`` edges are processed in a single task. Larger graphs are first
    reduced to a spanning forest per partition. Each iteration then applies pointer jumping, salting
    skewed roots, and repartitions by node to merge each node's candidate roots. A node has at most
    one candidate per upstream partition.
    """
    edges = materialize_to_storage(edges.toDF("node", "root").filter("node != root"))
    if edges.count() <= max_edges_per_task:
        return _build_spanning_forest(edges.coalesce(1))
    forest = _build_spanning_forest(edges)
    while True:
        parents = materialize_to_storage(
            forest.groupBy("node").agg(
                F.min("root").alias("above"), count("*").alias("roots")
            )
        )
        root_parents = parents.select(col("node").alias("root"), "above")
        joined = materialize_to_storage(
            lookup_join(forest, root_parents, ["root"], ["node"])
        )
        if (
            parents.filter("roots > 1").isEmpty()
            and joined.filter(isnotnull("above")).isEmpty()
        ):
            return forest
        compressed = joined.select("node", coalesce("above", "root").alias("root"))
        forest = _build_spanning_forest(compressed.repartition("node"))


def with_components(df: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` from ``find_component_roots`` and flag root rows as ``kept``."""
    joined = df.join(roots.toDF(id_column, "component_id"), id_column, "left")
    is_root = isnull("component_id")
    return joined.withColumns(
        {"component_id": coalesce("component_id", id_column), "kept": is_root}
    )
