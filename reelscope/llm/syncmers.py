"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (``k`` code points) is an anchor if its minimum s-mer (substring of ``s`` code points) is at
its start or end. Selection depends only on the k-mer itself, so a shared passage has the same
anchors in every text, regardless of context. About 2 in ``k - s + 1`` k-mers are anchors, and any
``k - s`` consecutive k-mers include at least one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from reelscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_code_points,
    deduplicate_within_rows,
    flatten_bytes,
    to_list_array,
    mix64,
    ranges,
    offsets_to_row_indices,
    hash_spans,
)
from reelscope.llm.frames import text_of, with_computed_columns

_HASH_TYPE = np.dtype("<u8")


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values by combining overlapping subwindows of doubling size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_GAMMA + right)


@dataclass(frozen=True)
class SyncmerSelector:
    """Selects syncmer anchors. A short text with no syncmers is treated as a single anchor."""

    k: int = 20
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError(
                f"s must lie between 0 and k, but s={self.s} and k={self.k}"
            )

    def with_anchors(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``anchors``, an ordered array of code point ``position`` and ``hash``.

        Null or empty text yields an empty array. Preserves all rows and does not shuffle.
        """

        def find_anchors(texts: pa.Array) -> list[pa.Array]:
            positions, hashes, offsets = self._anchors(texts)
            fields = [positions.astype(np.int32), hashes.view(np.int64)]
            return [
                to_list_array(
                    pa.StructArray.from_arrays(fields, ["position", "hash"]), offsets
                )
            ]

        schema = "anchors array<struct<position: int, hash: long>>"
        return with_computed_columns(df, find_anchors, [text_of(text_col)], schema)

    def with_fingerprints(
        self, df: DataFrame, text_col: str = "text", *other_cols: str
    ) -> DataFrame:
        """Add the ``fingerprint`` of ``text_col`` and its similarity to each of ``other_cols``.

        A fingerprint packs a text's distinct anchor hashes in ascending order, eight bytes each.
        Null or empty text yields an empty fingerprint. Each of ``other_cols`` adds
        ``<column>_fingerprint`` and ``near_<column>``, computed as in ``with_jaccard_similarity``.
        Preserves all rows, including duplicates, and replaces existing columns of the same name.
        """

        def compare_fingerprints(*columns: pa.Array) -> list:
            hash_sets = (
                deduplicate_within_rows(*self._anchors(column)[1:])
                for column in columns
            )
            base, *others = (
                to_binary_array(hashes.astype(_HASH_TYPE), offsets)
                for hashes, offsets in hash_sets
            )
            return [
                base,
                *(
                    output
                    for other in others
                    for output in (other, _fingerprint_similarities(base, other))
                ),
            ]

        comparison_fields = (
            f"`{name}_fingerprint` binary, `near_{name}` double" for name in other_cols
        )
        schema = ", ".join(["fingerprint binary", *comparison_fields])
        return with_computed_columns(
            df,
            compare_fingerprints,
            list(map(text_of, (text_col, *other_cols))),
            schema,
        )

    def with_shared_passages(
        self, pairs_df: DataFrame, text_col: str, other_text_col: str
    ) -> DataFrame:
        """Add or replace ``passages``, an array of ``start``, ``other_start`` and ``length``.

        A passage is a run of overlapping anchors with the same relative positions in both texts.
        Any common substring of at least ``2k - s - 1`` code points is detected. If it repeats in
        the other text, the occurrence nearest to the previous match is used. Null or empty texts
        yield no passages.
        """

        def match_passages(texts: pa.Array, other_texts: pa.Array) -> list[list]:
            lengths = np.diff(to_code_points(texts)[1]).tolist()
            return [
                list(
                    map(
                        self._passages,
                        self._by_row(texts),
                        self._by_row(other_texts),
                        lengths,
                    )
                )
            ]

        schema = "passages array<struct<start: int, other_start: int, length: int>>"
        return with_computed_columns(
            pairs_df,
            match_passages,
            [text_of(text_col), text_of(other_text_col)],
            schema,
        )

    def _anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor positions (relative to each text), anchor hashes and row offsets."""
        code_points, offsets = to_code_points(texts)
        n_chars = len(code_points)
        last_smer_offset = self.k - self.s
        padded = np.zeros(n_chars + self.k - 1, np.uint64)
        padded[:n_chars] = code_points
        smers = _sliding_reduce(padded, self.s, _combine_hashes)
        min_smers = _sliding_reduce(smers, last_smer_offset + 1, np.minimum)
        is_anchor = (smers[:n_chars] == min_smers) | (
            smers[last_smer_offset:] == min_smers
        )
        tail_lengths = np.minimum(np.diff(offsets), self.k - 1)
        is_anchor[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        positions = np.flatnonzero(is_anchor)
        hashes = smers[positions + last_smer_offset]
        for shift in range(0, last_smer_offset, self.s):
            hashes = _combine_hashes(hashes, smers[positions + shift])

        anchor_offsets = np.searchsorted(positions, offsets)
        fallback_rows = np.flatnonzero(
            (np.diff(anchor_offsets) == 0) & (tail_lengths > 0)
        )
        full_text_hashes = hash_spans(
            code_points, offsets[fallback_rows], offsets[fallback_rows + 1]
        )
        positions = np.insert(
            positions, anchor_offsets[fallback_rows], offsets[fallback_rows]
        )
        hashes = np.insert(hashes, anchor_offsets[fallback_rows], full_text_hashes)
        anchor_offsets = np.searchsorted(positions, offsets)
        return (
            positions - offsets[offsets_to_row_indices(anchor_offsets)],
            hashes,
            anchor_offsets,
        )

    def _by_row(self, texts: pa.Array) -> list[dict[int, int]]:
        positions, hashes, offsets = (array.tolist() for array in self._anchors(texts))
        return [
            dict(zip(positions[start:end], hashes[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]

    def _passages(
        self, anchors: dict[int, int], other_anchors: dict[int, int], text_length: int
    ) -> list[tuple]:
        positions_by_hash = defaultdict(list)
        for position, anchor_hash in other_anchors.items():
            positions_by_hash[anchor_hash].append(position)
        passages: list[tuple] = []
        start = end = shift = 0
        for position, anchor_hash in anchors.items():
            if (
                passages
                and position <= end
                and other_anchors.get(position + shift) == anchor_hash
            ):
                passages.pop()
            elif anchor_hash in positions_by_hash:
                start = position
                shift = (
                    _find_nearest(positions_by_hash[anchor_hash], position + shift)
                    - position
                )
            else:
                continue
            end = min(position + self.k, text_length)
            passages.append((start, start + shift, end - start))
        return passages


def _find_nearest(sorted_values: list[int], target: int) -> int:
    index = bisect_left(sorted_values, target)
    return min(
        sorted_values[max(index - 1, 0) : index + 1],
        key=lambda value: abs(value - target),
    )


def _unpack_fingerprints(fingerprints: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(fingerprints)
    return np.split(data.view(_HASH_TYPE), offsets[1:-1] // _HASH_TYPE.itemsize)


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size) if len(merged) else 1.0


def _fingerprint_similarities(left: pa.Array, right: pa.Array) -> list[float]:
    return list(map(_jaccard, _unpack_fingerprints(left), _unpack_fingerprints(right)))


def with_jaccard_similarity(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add or replace ``likeness``, the Jaccard similarity of two fingerprint columns.

    Null fingerprints are treated as empty, and two empty fingerprints have a similarity of 1.
    """
    inputs = [coalesce(name, lit(b"")) for name in (left, right)]
    return with_computed_columns(
        df,
        lambda *columns: [_fingerprint_similarities(*columns)],
        inputs,
        "likeness double",
    )
