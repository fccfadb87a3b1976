"""Topic-independent text features: character classes, word lengths and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscope.llm.arrays import (
    GOLDEN_GAMMA,
    build_code_point_table,
    to_code_points,
    deduplicate_within_rows,
    ranges,
    offsets_to_row_indices,
    find_runs,
    hash_spans,
)

# Smoothing terms added to the denominators to avoid extreme ratios for very short texts.
EXTRA_CHARACTERS, EXTRA_WORDS = 40, 8
MAX_WORD_LENGTH = 16
# Count repeats within windows of this many words, since any long text contains some repetition.
WINDOW_WORDS = 256

_BLANK, _NEWLINE, _LOWER, _UPPER, _DIGIT, _OTHER = range(6)
_N_CLASSES = _OTHER + 1 + len(string.punctuation)
N_FEATURES = _N_CLASSES + MAX_WORD_LENGTH + 3


def character_classes() -> np.ndarray:
    """Map each code point to a character class. Each ASCII punctuation mark has its own class."""
    classes = np.where(build_code_point_table(pc.utf8_is_alpha), _LOWER, _OTHER).astype(
        np.uint8
    )
    classes[build_code_point_table(pc.utf8_is_upper)] = _UPPER
    classes[build_code_point_table(pc.utf8_is_numeric)] = _DIGIT
    classes[build_code_point_table(pc.utf8_is_space)] = _BLANK
    classes[ord("\n")] = _NEWLINE
    classes[list(string.punctuation.encode())] = np.arange(_OTHER + 1, _N_CLASSES)
    return classes


def extract_form_features(class_lookup: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return square roots of the character-class, word-length and repetition frequencies."""
    code_points, offsets = to_code_points(texts)
    char_classes = class_lookup.take(code_points)
    starts, ends = find_runs(char_classes > _NEWLINE, offsets)
    word_hashes = hash_spans(code_points, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)

    def histogram(
        values: np.ndarray, row_offsets: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_indices = offsets_to_row_indices(row_offsets) * n_bins + values
        return np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[word_offsets[word_offsets < len(values)]] = 0
        return shifted

    def count_repeats(ngrams: np.ndarray) -> np.ndarray:
        distinct_offsets = deduplicate_within_rows(
            ngrams + window_ids.view(np.uint64), word_offsets
        )[1]
        return n_words - np.diff(distinct_offsets)

    n_words = np.diff(word_offsets)
    bigrams = lag(word_hashes) * GOLDEN_GAMMA + word_hashes
    window_ids = ranges(np.zeros_like(n_words), n_words) // WINDOW_WORDS
    word_features = [
        histogram(
            np.minimum(ends - starts, MAX_WORD_LENGTH) - 1,
            word_offsets,
            MAX_WORD_LENGTH,
        ),
        histogram(word_hashes == lag(word_hashes), word_offsets, 2)[:, 1],
        count_repeats(bigrams),
        count_repeats(lag(bigrams) * GOLDEN_GAMMA + word_hashes),
    ]
    frequencies = [
        histogram(char_classes, offsets, _N_CLASSES)
        / (np.diff(offsets) + EXTRA_CHARACTERS)[:, None],
        np.column_stack(word_features) / (n_words + EXTRA_WORDS)[:, None],
    ]
    return np.sqrt(np.hstack(frequencies))
