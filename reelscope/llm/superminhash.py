"""Word shingle sets and their SuperMinHash signatures (Ertl, arXiv:1706.05698).

Standard MinHash computes each signature slot independently. In SuperMinHash, each element assigns
the ranks 0 to m - 1 to the m slots using its own random permutation. This correlation lowers the
variance of the similarity estimate and allows early termination: once every slot is filled, higher
ranks cannot change the signature, so a large set costs about one step per element instead of m.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscope.llm.arrays import (
    GOLDEN_GAMMA,
    deduplicate_within_rows,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    find_runs,
    hash_spans,
)

# Each slot stores the rank in its high bits and a random fraction in its low bits.
RANK_SHIFT = 48
# Keep this a uint64: a Python int would give arrays a dtype that ``np.minimum.at`` casts per element.
EMPTY = np.uint64(np.iinfo(np.uint64).max)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, with row offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields a single shingle, and a text with no words yields an empty set.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    word_hashes = hash_spans(data, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingle_starts = ranges(word_offsets[:-1], n_shingles)
    row_ends = np.repeat(word_offsets[1:], n_shingles)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for i in range(shingle_size):
        word_hash = np.where(
            shingle_starts + i < row_ends,
            word_hashes.take(shingle_starts + i, mode="clip"),
            0,
        )
        shingles = mix64(shingles * GOLDEN_GAMMA + word_hash)
    return deduplicate_within_rows(shingles, lengths_to_offsets(n_shingles))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` values per set. Empty sets get ``EMPTY`` in every slot.

    The Fisher-Yates shuffles are vectorised across elements, one rank per iteration. A set's
    elements are skipped once all of its slots are filled.
    """
    signatures = np.full((len(offsets) - 1, n_slots), EMPTY)
    row_indices = offsets_to_row_indices(offsets)
    permutations = None
    perm_offsets = None
    for rank, salt in enumerate(
        np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        hashes = mix64(elements + salt)
        swap_indices = rank + ((hashes >> 32) * np.uint64(n_slots - rank) >> 32).astype(
            np.int64
        )
        if permutations is None:
            target_slots = swap_indices
        else:
            target_slots = permutations[perm_offsets + swap_indices]
            permutations[perm_offsets + swap_indices] = permutations[
                perm_offsets + rank
            ]
        candidates = np.uint64(rank << RANK_SHIFT) | mix64(hashes) >> np.uint64(
            64 - RANK_SHIFT
        )
        np.minimum.at(
            signatures.reshape(-1), row_indices * n_slots + target_slots, candidates
        )
        active = np.flatnonzero((signatures.max(axis=1) == EMPTY)[row_indices])
        if not len(active):
            break
        elements = elements[active]
        row_indices = row_indices[active]
        if permutations is None:
            # Allocate permutations lazily: large sets finish at the first rank and never need them.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(active)
            )
            perm_offsets = np.arange(len(active)) * n_slots
            permutations[perm_offsets + swap_indices[active]] = 0
        else:
            perm_offsets = perm_offsets[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature into ``n_bands`` equal-sized LSH bands. Different bands never share a key."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for band_row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + band_row)
    return keys.view(np.int64)
