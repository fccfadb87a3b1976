"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the smallest hash. This shrinks the graph by a
constant factor even along chains, so the number of iterations is logarithmic.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from reelscope.operators.lineage import materialize, materialize_to_storage
from reelscope.operators.skew import HotKeys
from reelscope.session import run_concurrently


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directed_edges)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _pick_roots(neighbours: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's ``root`` in this iteration: itself or a neighbour, by lowest hash."""
    candidates = [
        struct(xxhash64(lit(iteration), name).alias("lot"), col(name).alias("root"))
        for name in ("node", "other")
    ]
    return neighbours.groupBy("node").agg(
        F.min(least(*candidates))["root"].alias("root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its component's ``root``.

    Nodes with no edge to another node are omitted.
    """
    edges = materialize_to_storage(_canonicalize_edges(edges))
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while not edges.isEmpty():
        neighbours = _symmetrize_edges(edges)
        roots, hot_keys = run_concurrently(
            edges.sparkSession,
            partial(materialize, _pick_roots(neighbours, len(contractions))),
            partial(HotKeys, neighbours, ["node"]),
        )
        contractions.append((roots, hot_keys))
        for src, dst in ("ab", "ba"):
            edges = hot_keys.join(
                edges, roots.toDF(src, f"root_{src}"), [src], [dst], "inner"
            )
        edges = materialize_to_storage(
            _canonicalize_edges(edges.select("root_a", "root_b").toDF("a", "b"))
        )
    # A root shared by many nodes had a high degree in its iteration, so the same hot keys apply.
    labels = edges.toDF("node", "root")
    for roots, hot_keys in reversed(contractions):
        joined_df = hot_keys.join(
            roots, labels.toDF("root", "final"), ["root"], ["node"]
        )
        labels = joined_df.select("node", coalesce("final", "root").alias("root"))
    return labels
