"""Near-duplicate document detection using SuperMinHash banding, exact verification and union-find.

Candidate pairs are never materialized. Documents with identical shingle sets are linked by digest,
and only one is processed further. Documents that share bands are grouped into neighbourhoods, where
each task verifies links on the full shingle sets and skips pairs already in the same component.

Large neighbourhoods are split into blocks, and intra-block links connect most of their members.
Those outside the largest component are then compared with every block, so no candidate is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from reelscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
)
from reelscope.llm.frames import map_groups, iter_slices, text_of, with_computed_columns
from reelscope.llm.neighbourhoods import (
    assign_block,
    explode_blocks,
    build_neighbourhoods,
    pivots,
    join_lookup_table,
)
from reelscope.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from reelscope.llm.union_find import find_component_roots, with_components
from reelscope.operators.keyed import first_per_key
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.skew import LookupTable

# Replicate one in this many documents to a second block to connect components across blocks.
_VISITOR_ONE_IN = 8
# An assignment maps a document to a tile; ``probes`` marks rows to compare with the rest of it.
_TILE_KEYS = ("pivot", "stray_block", "block")
_ASSIGNMENT_COLUMNS = (*_TILE_KEYS, "doc_id", "component", "probes")


def _compute_sketches(words: int, bands: int, rows: int, texts: pa.Array) -> list:
    """Return the size, 128-bit digest and band keys of each text's shingle set."""
    shingles, offsets = compute_shingle_sets(texts, words)
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    np.cumsum(np.column_stack([shingles, mix64(shingles)]), axis=0, out=prefix_sums[1:])
    band_keys = compute_band_keys(
        compute_signatures(shingles, offsets, bands * rows), bands
    )
    row_offsets = np.arange(len(offsets))
    digests = to_binary_array(
        np.diff(prefix_sums[offsets], axis=0).ravel(), row_offsets * 2
    )
    return [
        np.diff(offsets),
        digests,
        to_list_array(band_keys.ravel(), row_offsets * bands),
    ]


def _verify_tile(
    words: int, threshold: Fraction, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Compare probe rows with rows in other components; return old and new ids of merged ones."""
    shingle_sets = [
        compute_shingle_sets(*chunk, words)
        for chunk in iter_slices([tile["text"].combine_chunks()])
    ]
    codes, vocabulary = pd.factorize(
        np.concatenate([shingles for shingles, _ in shingle_sets])
    )
    sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    in_probe = np.zeros(len(vocabulary), bool)
    numerator, denominator = threshold.as_integer_ratio()
    old_roots = tile["component"].to_numpy()
    roots, is_pending = old_roots.copy(), sizes > 0
    for row in np.flatnonzero(tile["probes"].to_numpy() & is_pending):
        is_pending[row], size = False, sizes[row]
        passes_size_filter = denominator * np.minimum(
            sizes, size
        ) >= numerator * np.maximum(sizes, size)
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (roots != roots[row])
        )
        if not len(candidates):
            continue
        probe_codes = codes[offsets[row] : offsets[row + 1]]
        lengths = sizes[candidates]
        in_probe[probe_codes] = True
        hits = in_probe[codes[ranges(offsets[candidates], lengths)]]
        in_probe[probe_codes] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        if len(
            matches := candidates[
                denominator * overlap >= numerator * (size + lengths - overlap)
            ]
        ):
            roots[np.isin(roots, roots[matches])] = roots[row]
    return old_roots[old_roots != roots], roots[old_roots != roots]


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Return tile assignments for comparing documents within each block."""
    is_replicated = pmod(xxhash64("doc_id"), lit(_VISITOR_ONE_IN)) == 0
    blocks = array(
        assign_block("doc_id"), when(is_replicated, assign_block("doc_id", seed=1))
    )
    block = explode(array_distinct(array_compact(blocks)))
    return members.select("pivot", lit(0), block, "doc_id", "doc_id", lit(True)).toDF(
        *_ASSIGNMENT_COLUMNS
    )


def _assign_cross_block_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return tile assignments comparing members outside the largest component with every block."""
    members = materialize_to_storage(with_components(members, "doc_id", roots))
    component_sizes = members.groupBy("pivot", "component_id").count()
    largest = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "component_id")).alias("main")
    )
    unmerged = join_lookup_table(
        members, LookupTable(materialize_to_storage(largest), "pivot"), "inner"
    )
    unmerged = unmerged.where(col("component_id") != col("main.component_id"))
    block_counts = unmerged.groupBy("pivot").agg(
        ceil(F.sum("load")).alias("stray_blocks")
    )
    block_counts = LookupTable(materialize_to_storage(block_counts), "pivot")
    id_cols = ["doc_id", "component_id"]
    probes = join_lookup_table(unmerged, block_counts, "inner").select(
        "pivot",
        assign_block("doc_id", "stray_blocks"),
        explode_blocks(),
        *id_cols,
        lit(True),
    )
    candidates = join_lookup_table(members, block_counts, "inner").select(
        "pivot",
        explode_blocks("stray_blocks"),
        assign_block("doc_id"),
        *id_cols,
        lit(False),
    )
    return probes.union(candidates).toDF(*_ASSIGNMENT_COLUMNS)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose ``words``-word shingle sets meet a Jaccard similarity ``threshold``.

    ``miss_chance`` bounds the probability that a pair exactly at the threshold shares none of the
    ``bands``; more similar pairs are missed far less often. Blocks hold about ``block_documents``
    documents or ``block_shingles`` shingles, which bounds task memory without affecting the result.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    miss_chance: float = 1e-5
    block_documents: int = 256
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def rows_per_band(self) -> int:
        """The largest number of rows per band, up to eight, that satisfies ``miss_chance``."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** self.bands for rows in range(1, 9)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_chance),
            default=1,
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that
        is the row's id. Rows with a null id, null text or no words are never linked. Rows with the
        same id count as one document, linked through any of their texts. Columns other than
        ``doc_id`` and ``text`` are ignored. ``docs`` is evaluated twice, so pass a plain scan.
        """
        texts = docs.select(col("doc_id").cast("long"), text_of("text").alias("text"))
        kernel = partial(_compute_sketches, self.words, self.bands, self.rows_per_band)
        schema = "n_shingles long, digest binary, buckets array<long>"
        sketches = materialize_to_storage(
            with_computed_columns(texts, kernel, ["text"], schema).drop("text")
        )
        valid_sketches = sketches.where((col("n_shingles") > 0) & isnotnull("doc_id"))
        with_pivots = join_lookup_table(
            valid_sketches, pivots(valid_sketches, "digest", "doc_id"), "left"
        )
        is_duplicate = coalesce(col("pivot") < col("doc_id"), lit(False))
        duplicate_edges = with_pivots.where(is_duplicate).select("doc_id", "pivot")

        min_load = lit(1 / self.block_documents)
        load = greatest(col("n_shingles") / self.block_shingles, min_load)
        members = build_neighbourhoods(
            with_pivots.where(~is_duplicate).withColumn("load", load), "doc_id"
        )
        member_texts = LookupTable.of_values(members, "doc_id").join(
            texts, "doc_id", "left_semi"
        )
        member_texts = materialize_to_storage(member_texts.distinct())
        roots = find_component_roots(
            self._links(_assign_intra_block_tiles(members), member_texts).union(
                duplicate_edges
            )
        )
        multi_block = members.where(col("blocks") > 1)
        if not multi_block.isEmpty():
            roots = find_component_roots(
                self._links(
                    _assign_cross_block_tiles(multi_block, roots), member_texts
                ).union(roots)
            )
        return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", roots)

    def drop_from(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the smallest id per component and preserving all columns.

        Rows with the same id and text are deduplicated. Rows with a null id are always kept.
        """
        id_counts = (
            self.components(docs)
            .where(isnotnull("doc_id"))
            .groupBy("doc_id", "kept")
            .count()
        )
        affected_ids = materialize_to_storage(
            id_counts.where(~col("kept") | (col("count") > 1))
        )
        wrapped = docs.select("doc_id", struct("*").alias("row"))
        result = LookupTable(affected_ids.select("doc_id"), "doc_id").join(
            wrapped, "doc_id", "left_anti"
        )
        duplicate_ids = affected_ids.where("kept").select("doc_id")
        if not duplicate_ids.isEmpty():
            duplicate_rows = LookupTable(duplicate_ids, "doc_id").join(
                wrapped, "doc_id", "left_semi"
            )
            duplicate_rows = duplicate_rows.withColumn("digest", sha2("row.text", 256))
            deduplicated = first_per_key(
                duplicate_rows, ["doc_id", "digest"], [col("row").cast("string")]
            )
            result = result.union(deduplicated.drop("digest"))
        return result.select("row.*")

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        verify = partial(
            _verify_tile, self.words, Fraction(self.threshold).limit_denominator(10**6)
        )
        return map_groups(
            assignments.join(texts, "doc_id"),
            _TILE_KEYS,
            verify,
            "node long, root long",
        )
