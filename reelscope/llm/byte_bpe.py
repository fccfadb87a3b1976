"""Byte-level BPE tokenizer for encoding text columns to token ids and decoding them."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, get, lit, octet_length, substring

from reelscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from reelscope.llm.frames import text_of, with_computed_columns
from reelscope.llm.pair_merging import (
    ENCODE_SLICE_BYTES,
    ID_TYPE,
    PairMerger,
    PieceCache,
)
from reelscope.llm.pretokenizer import Pretokenizer

_ENCODED_SCHEMA = "ids binary, n_tokens long, offsets array<int>"


def _decode(vocabulary: pa.Array, packed_ids: pa.Array) -> pa.Array:
    """Look up all token bytes in one batch, then split them into rows using the id offsets."""
    data, offsets = flatten_bytes(packed_ids)
    tokens = vocabulary.take(data.view(ID_TYPE))
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    decoded, token_offsets = flatten_bytes(tokens)
    return to_binary_array(decoded, token_offsets[offsets // ID_TYPE.itemsize])


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._sizes = (
            pc.binary_length(self._tokens).fill_null(0).to_numpy().astype(np.int32)
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._merger = PairMerger(
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache()

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a local file with a base64 token and its rank on each line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize each full text and add ``ids``, ``n_tokens`` and ``offsets``, without a shuffle.

        ``ids`` packs the ids as little-endian unsigned 32-bit integers. ``offsets`` holds each
        token's starting byte offset, for ``decode_token_range``. There are no special tokens.

        Null or empty text produces no tokens. All rows are preserved, including duplicates. Input
        columns are preserved unless an output column has the same name.
        """
        return with_computed_columns(
            df, self._encode, [text_of(text_col)], _ENCODED_SCHEMA, ENCODE_SLICE_BYTES
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode packed ids to bytes, adding or replacing the ``decoded`` column.

        Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
        """
        vocabulary = self._tokens
        packed_ids = coalesce(ids_col, lit(b""))
        return with_computed_columns(
            df, lambda ids: [_decode(vocabulary, ids)], [packed_ids], "decoded binary"
        )

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in a single pass to validate a vocabulary against a corpus."""

        def encode_and_decode(texts: pa.Array) -> list:
            encoded = self._encode(texts)
            return [*encoded, _decode(self._tokens, encoded[0])]

        schema = f"{_ENCODED_SCHEMA}, decoded binary"
        return with_computed_columns(
            df, encode_and_decode, [text_of(text_col)], schema, ENCODE_SLICE_BYTES
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges to each piece.

        A piece already in the vocabulary maps to that token, even if no merge sequence produces it.
        """
        data, offsets = flatten_bytes(pieces)
        exact_matches = pc.index_in(pieces, self._tokens)
        match_ids = exact_matches.fill_null(0).to_numpy().astype(ID_TYPE)
        merged = self._merger.merge(self._byte_ids[data], offsets)
        return pc.if_else(
            exact_matches.is_null(),
            merged,
            to_binary_array(match_ids, np.arange(len(exact_matches) + 1)),
        )

    def _encode(self, texts: pa.Array) -> list:
        pieces, first_piece_indices = self._pretokenizer.split(texts)
        packed_ids, piece_offsets = flatten_bytes(self._cache.ids(pieces, self._merge))
        ids = packed_ids.view(ID_TYPE)
        offsets = piece_offsets[first_piece_indices] // ID_TYPE.itemsize
        starts = lengths_to_offsets(self._sizes.take(ids))
        token_counts = np.diff(offsets)
        relative_starts = starts[:-1] - np.repeat(starts[offsets[:-1]], token_counts)
        return [
            to_binary_array(ids, offsets),
            token_counts,
            to_list_array(relative_starts.astype(np.int32), offsets),
        ]


def decode_token_range(
    text_col: str, offsets_col: str, start_token: Column, end_token: Column
) -> Column:
    """Return the bytes of tokens ``[start_token, end_token)`` using offsets, without a vocabulary."""
    data = text_of(text_col).cast("binary")
    start_byte, end_byte = (
        coalesce(get(offsets_col, i), octet_length(data))
        for i in (start_token, end_token)
    )
    return substring(data, start_byte + 1, end_byte - start_byte)
