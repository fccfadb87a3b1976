"""Near-duplicate embedding detection using cross-polytope LSH, cosine similarity and union-find.

Identical vectors are first collapsed into one weighted point. Points that share buckets are grouped
into neighbourhoods, each verified with one matrix product or, if large, in tiles of two blocks.
Candidate pairs are never materialized: each tile returns link counts and a spanning forest. To
avoid double counting, a pair is counted only in its shared neighbourhood with the smallest pivot.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    exists,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelscope.llm.arrays import to_list_array
from reelscope.llm.cross_polytope import CrossPolytopeLsh
from reelscope.llm.frames import map_groups, with_computed_columns
from reelscope.llm.neighbourhoods import (
    assign_block,
    explode_blocks,
    build_neighbourhoods,
)
from reelscope.llm.union_find import find_component_roots, find_roots, with_components
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.skew import lookup_join

BLOCK_POINTS = 256

# Process about 1,000 vectors per slice so that their rotations fit in the CPU cache.
_SLICE_BYTES = 1 << 16


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors in float64, rescaling first to avoid overflow and underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _buckets(
    hashing: CrossPolytopeLsh, vectors: pa.Array, spaces: pa.Array
) -> list[pa.Array]:
    dimensions = vectors.value_lengths().to_numpy()
    hashes = np.empty((len(vectors), hashing.tables * hashing.probes), np.int64)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        hashes[rows] = hashing.buckets(_normalize_vectors(vectors.take(rows)))
    hashes ^= spaces.to_numpy()[:, None]
    return [to_list_array(hashes.ravel(), np.arange(len(hashes) + 1) * hashes.shape[1])]


def _shares_earlier_pivot(pivots: pa.Array, pivot: int) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a neighbourhood with a smaller pivot."""
    rows = pivots.value_parent_indices().to_numpy()
    flat_pivots = pivots.flatten().to_numpy()
    earlier_pivots, columns = np.unique(
        flat_pivots[flat_pivots < pivot], return_inverse=True
    )
    membership = np.zeros((len(pivots), len(earlier_pivots)), np.float32)
    membership[rows[flat_pivots < pivot], columns] = 1
    return membership @ membership.T > 0


def _verify_tile(threshold: float, tile: pa.Table) -> list[np.ndarray]:
    """Return each newly linked ``point`` with its link count, id and root id within the tile."""
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if not adjacency.any():
        return [np.empty(0, np.int64)] * 4
    if tile["low"][0] != tile["high"][0]:
        block = tile["block"].to_numpy()
        adjacency &= block[:, None] != block
    adjacency &= ~_shares_earlier_pivot(
        tile["pivots"].combine_chunks(), tile["pivot"][0].as_py()
    )
    n_links = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
    root_rows = np.arange(len(tile))
    rows, roots = find_roots(*np.nonzero(adjacency))
    root_rows[rows] = roots
    ids = tile["first_id"].to_numpy()
    matched = np.flatnonzero(n_links)
    return [
        tile["point"].to_numpy()[matched],
        n_links[matched],
        ids[matched],
        ids[root_rows[matched]],
    ]


def _assign_tiles(points: DataFrame, block_points: int) -> DataFrame:
    """Return one row per ``pivot``, block pair (``low``, ``high``) and point in either block."""
    members = build_neighbourhoods(
        points.withColumn("load", lit(1 / block_points)), "point"
    )
    pivots_by_point = members.groupBy("point").agg(
        collect_list(struct("pivot", "blocks")).alias("all")
    )
    assignments = (
        points.select("point", "space", "vector", "first_id", "copies")
        .join(pivots_by_point, "point")
        .select("*", col("all.pivot").alias("pivots"), inline("all"))
        .select(
            "*", assign_block("point").alias("block"), explode_blocks().alias("other")
        )
    )
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    return assignments.withColumns(block_pair).drop("all", "blocks", "other")


def _build_sized_lsh(embeddings: DataFrame, threshold: float) -> CrossPolytopeLsh:
    length = array_size("embedding").alias("length")
    group_sizes = (
        embeddings.groupBy("label", length).count().dropna().filter("count > 1")
    )
    max_dimension, max_count = group_sizes.agg(F.max("length"), F.max("count")).first()
    return CrossPolytopeLsh.sized_for(threshold, max_dimension or 1, max_count or 1)


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float,
    hashing: CrossPolytopeLsh | None = None,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest reachable id) and ``kept`` (whether that is the row's id) for each row. Every link
    meets ``threshold``, and bucket sizes are not capped. By default, LSH is tuned to the threshold,
    highest dimension and largest label group, keeping the false negative rate stable across datasets.

    Rows with a null id or label are never linked, nor are vectors that are null, empty, zero or
    contain a null or non-finite element. Vectors of different dimensions are not linked. Duplicate
    rows link to each other, and rows with the same id share a component. Other columns are ignored.
    """
    vector, label = col("embedding"), col("label")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        isnotnull("vec_id")
        & label.isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    )
    digest = struct(*(xxhash64(lit(salt), label, vector).alias(salt) for salt in "ab"))
    hashed = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid, digest).alias("digest"),
        xxhash64(label, size(vector)).alias("space"),
        vector.alias("vector"),
    )
    grouped = hashed.dropna(subset="digest").groupBy("digest", "space", "vector")
    points = grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    kernel = partial(_buckets, hashing or _build_sized_lsh(embeddings, threshold))
    points = with_computed_columns(
        points, kernel, ["vector", "space"], "buckets array<long>", _SLICE_BYTES
    )
    points = materialize_to_storage(
        points.withColumn("point", monotonically_increasing_id())
    )

    assignments = _assign_tiles(points, block_points)
    tile_keys = ["space", "pivot", "low", "high"]
    schema = "point long, n_links long, first_id long, partner_id long"
    matches = materialize_to_storage(
        map_groups(assignments, tile_keys, partial(_verify_tile, threshold), schema)
    )
    link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    totals = points.join(link_counts, "point", "left").select(
        "digest",
        "first_id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    ids = materialize_to_storage(hashed.select("vec_id", "digest"))
    ids = materialize_to_storage(
        lookup_join(ids, totals.filter("n_links > 0"), ["digest"], ["vec_id"])
    )
    duplicate_edges = ids.filter("vec_id != first_id").select("vec_id", "first_id")
    roots = find_component_roots(
        matches.select("first_id", "partner_id").union(duplicate_edges)
    )
    ids_with_counts = ids.select("vec_id", zeroifnull("n_links").alias("n_links"))
    return with_components(ids_with_counts, "vec_id", roots)
