"""Encodes text columns as token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelscope.llm.arrays import to_binary_array, flatten_bytes
from reelscope.llm.frames import text_of, with_computed_columns
from reelscope.llm.pair_merging import (
    ENCODE_SLICE_BYTES,
    ID_TYPE,
    PairMerger,
    PieceCache,
)

# Config for a lowercasing byte-level BPE with an end-of-word suffix. Such a tokenizer drops
# whitespace and encodes each word independently, so ids can be cached per word.
END_OF_WORD_SUFFIX = "</w>"
WORD_BPE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "model": {
        "type": "BPE",
        "dropout": None,
        "continuing_subword_prefix": None,
        "end_of_word_suffix": END_OF_WORD_SUFFIX,
        "ignore_merges": False,
    },
}
# Matches words of Latin-1 letters, digits and ASCII punctuation, excluding the apostrophe
# (contractions) and "<" (special tokens). Normalising these words only lowercases them.
PLAIN_WORD_PATTERN = r"^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"

_LETTER, _DIGIT, _MARK = range(3)


def _is_word_level_bpe(config: dict) -> bool:
    return all(
        (config.get(section) or {}).get(key) == value
        for section, expected in WORD_BPE_CONFIG.items()
        for key, value in expected.items()
    ) and all(
        "<" in token["content"] and token["content"].split() == [token["content"]]
        for token in config.get("added_tokens", [])
    )


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


class _VectorizedBPE:
    """Applies end-of-word BPE to batches of plain words, several times faster than per word."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        byte_chars = _bytes_to_unicode()
        self._inner_ids = np.array([vocabulary[c] for c in byte_chars], np.int32)
        self._final_ids = np.array(
            [vocabulary[c + END_OF_WORD_SUFFIX] for c in byte_chars], np.int32
        )
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merger = PairMerger(
            (vocabulary[left], vocabulary[right], rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(merge_pairs)
        )
        self._kinds = np.full(256, _LETTER, np.uint8)
        self._kinds[list(string.digits.encode())] = _DIGIT
        self._kinds[list(string.punctuation.encode())] = _MARK

    def ids(self, words: pa.Array) -> pa.Array:
        """Encode words as token ids. Merges never cross an end-of-word marker, so no split is needed."""
        data, offsets = flatten_bytes(pc.utf8_lower(words))
        char_classes = self._kinds[data]
        is_word_end = (char_classes != np.roll(char_classes, -1)) | (
            char_classes == _DIGIT
        )
        is_word_end[offsets[1:] - 1] = True
        symbols = np.where(is_word_end, self._final_ids[data], self._inner_ids[data])
        return self._merger.merge(symbols, offsets)


class TokenizerFile:
    """Produces the same ids as the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, path: str):
        """Load a local file. Its contents are serialised with the job, so executors need no copy."""
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._plain = (
            _VectorizedBPE(config["model"]) if _is_word_level_bpe(config) else None
        )
        self._cache = PieceCache()

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``ids``, the full text's token ids packed as little-endian uint32.

        Null text yields no ids. The file's truncation and padding settings are ignored.
        """
        encode_batch = self._word_by_word if self._plain else self._library_ids
        inputs = [text_of(text_col)]
        return with_computed_columns(
            df,
            lambda texts: [encode_batch(texts)],
            inputs,
            "ids binary",
            ENCODE_SLICE_BYTES,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _library_ids(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(e.ids, ID_TYPE).tobytes() for e in encodings], pa.large_binary()
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        needs_fallback = pc.and_not(pc.not_equal(words, ""), is_plain)
        ids = pa.repeat(pa.scalar(b"", pa.large_binary()), len(words))
        ids = pc.replace_with_mask(
            ids, is_plain, self._plain.ids(words.filter(is_plain))
        )
        return pc.replace_with_mask(
            ids, needs_fallback, self._library_ids(words.filter(needs_fallback))
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        packed_ids, offsets = flatten_bytes(
            self._cache.ids(words.flatten(), self._word_ids)
        )
        return to_binary_array(packed_ids, offsets[words.offsets.to_numpy()])
