"""Vectorised byte-pair encoding (BPE) merges and a cache of encoded pieces."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelscope.llm.arrays import to_binary_array, lengths_to_offsets, ranges

# Token ids are stored as little-endian uint32, the format that data loaders memory-map.
ID_TYPE = np.dtype("<u4")
# Longer pieces are merged individually with a heap to avoid quadratic running time.
SHORT_PIECE_LENGTH = 48
MAX_CACHED_PIECES = 250_000
# Larger text slices contain more duplicate pieces, which reduces cache lookups.
ENCODE_SLICE_BYTES = 1 << 21

_NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Merges the lowest-ranked adjacent pair, leftmost first, until no merge rule applies."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        """Index merge rules given as ``(left_id, right_id, rank, merged_id)`` tuples."""
        left, right, ranks, merged_ids = (
            np.array(list(rules), np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Merge each piece's initial symbol ids and return its packed token ids."""
        symbols = symbols.astype(np.int32)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        self._merge_short(symbols, starts, counts := lengths.copy())
        for piece in np.flatnonzero(lengths > SHORT_PIECE_LENGTH):
            ids = self._merge_long(symbols[starts[piece] : offsets[piece + 1]])
            symbols[starts[piece] : starts[piece] + len(ids)] = ids
            counts[piece] = len(ids)
        return to_binary_array(
            symbols[ranges(starts, counts)].astype(ID_TYPE), lengths_to_offsets(counts)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge the short pieces in place and update their ``counts``.

        Pieces of equal length form a matrix. Each iteration applies one merge per row, removing a
        column, and the next appends the pieces whose original length matches the new width.
        """
        pair_ranks = self._rank(symbols[:-1], symbols[1:])
        max_width = int(counts.max(initial=1, where=counts <= SHORT_PIECE_LENGTH))
        pieces = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_pieces = np.flatnonzero(counts == width)
            symbol_indices = starts[new_pieces, None] + np.arange(width)
            pieces = np.concatenate([pieces, new_pieces])
            ids = np.concatenate([ids, symbols[symbol_indices]])
            ranks = np.concatenate([ranks, pair_ranks[symbol_indices[:, :-1]]])
            positions = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(positions)), positions] == _NO_RANK
            symbols[starts[pieces[is_done], None] + np.arange(width)] = ids[is_done]
            counts[pieces[is_done]] = width
            active = np.flatnonzero(~is_done)
            pieces = pieces[active]
            ids, ranks = self._merge_at(
                ids.take(active, 0), ranks.take(active, 0), positions[active]
            )
        symbols[starts[pieces]] = ids[:, 0]
        counts[pieces] = 1

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows, width = ids.shape
        rows = np.arange(n_rows)
        merged_ids = self._merged[ranks[rows, positions]]
        ids[rows, positions] = merged_ids
        ids = np.delete(ids, rows * width + positions + 1).reshape(n_rows, width - 1)
        ranks = np.delete(ranks, rows * (width - 1) + positions).reshape(
            n_rows, width - 2
        )
        to_update = np.flatnonzero(positions > 0)
        ranks[to_update, positions[to_update] - 1] = self._rank(
            ids[to_update, positions[to_update] - 1], merged_ids[to_update]
        )
        to_update = np.flatnonzero(positions < width - 2)
        ranks[to_update, positions[to_update]] = self._rank(
            merged_ids[to_update], ids[to_update, positions[to_update] + 1]
        )
        return ids, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        ids, end = symbols.tolist(), len(symbols)
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_RANK]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = int(self._merged[rank]), None, _NO_RANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
                ranks[left] = _NO_RANK
                if (
                    next_pos[left] < end
                    and (key := ids[left] << 32 | ids[next_pos[left]]) in self._pairs
                ):
                    ranks[left] = int(self._ranks[self._pairs.get_loc(key)])
                    heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in ids if symbol is not None]


class PieceCache:
    """Caches token ids for the first pieces a task sees, which include the frequent ones."""

    def __init__(self, capacity: int = MAX_CACHED_PIECES):
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return every piece's packed token ids, encoding each distinct uncached piece once."""
        dict_encoded = pieces.dictionary_encode()
        keys = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        token_ids = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        if token_ids.null_count:
            is_missing = token_ids.is_null()
            new_ids = encode(dict_encoded.dictionary.filter(is_missing))
            token_ids = pc.replace_with_mask(token_ids, is_missing, new_ids)
            free_slots = self._capacity - len(self._known)
            new_keys = keys[is_missing.to_numpy(zero_copy_only=False)]
            self._known.update(
                zip(new_keys, new_ids[:free_slots].to_numpy(zero_copy_only=False))
            )
        return token_ids.take(dict_encoded.indices)
