r"""Pre-tokenization for byte-level BPE using array operations instead of a regular expression.

The pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that accounts for the pattern's lookahead, and each
class defines a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan gives the state at every position. The states determine the
piece boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscope.llm.arrays import (
    to_binary_array,
    build_code_point_table,
    to_code_points,
    flatten_bytes,
)

# Character classes. BLANK is whitespace followed by whitespace or the end of the text. Before
# non-whitespace, a space is LAST_SPACE and any other whitespace is LAST_BLANK. SHORT_QUOTE and
# LONG_QUOTE are apostrophes that start one- and two-letter contractions, such as 's and 're.
LETTER, DIGIT, OTHER, BLANK, LAST_BLANK, LAST_SPACE, SHORT_QUOTE, LONG_QUOTE = (
    CLASSES
) = range(8)
# Automaton states. The first four are inside a run of the class with the same index. LED follows a
# piece's leading space, and the last two count the letters remaining in a contraction.
IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_BLANKS, FRESH, LED, ONE_LEFT, TWO_LEFT = STATES = (
    range(8)
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new piece."""
    if char_class == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE):
        if state in (IN_OTHERS, LED):
            return IN_OTHERS, False
        return (ONE_LEFT if char_class == SHORT_QUOTE else TWO_LEFT), True
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (LED if char_class == LAST_SPACE else FRESH), True
    return char_class, state not in (char_class, LED)


def prefix_scan(items: np.ndarray, product_table: np.ndarray) -> np.ndarray:
    """Compute all prefix products of ``items`` under an associative multiplication table.

    Multiplies adjacent pairs, recursively scans the half-length array, then fills in the remaining
    positions. This takes linear work and a logarithmic number of array operations.
    """
    if len(items) < 2:
        return items
    flat_table = product_table.ravel()
    width = np.uint16(len(product_table))
    pair_prefixes = prefix_scan(
        flat_table.take(items[:-1:2] * width + items[1::2]), product_table
    )
    prefixes = items.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = flat_table.take(
        pair_prefixes[: (len(items) - 1) // 2] * width + items[2::2]
    )
    return prefixes


class Pretokenizer:
    """Splits text into pieces using precomputed character class and transition tables."""

    def __init__(self):
        self._classes = np.where(
            build_code_point_table(pc.utf8_is_alpha), LETTER, OTHER
        ).astype(np.uint8)
        self._classes[build_code_point_table(pc.utf8_is_numeric)] = DIGIT
        self._classes[WHITE_SPACE] = BLANK
        transition_table = np.array(
            [
                [_transition(state, char_class) for state in STATES]
                for char_class in CLASSES
            ]
        )
        transitions = [tuple(row) for row in transition_table[..., 0].tolist()]
        # Function s always returns state s. Every prefix starts with such a constant function, so
        # the id of the composed function equals the resulting state.
        functions = list(
            dict.fromkeys([*((state,) * len(STATES) for state in STATES), *transitions])
        )
        for function in functions:
            compositions = dict.fromkeys(
                tuple(transition[state] for state in function)
                for transition in transitions
            )
            functions.extend(
                [composed for composed in compositions if composed not in functions]
            )
        function_to_id = {function: idx for idx, function in enumerate(functions)}
        self._product = np.array(
            [
                [
                    function_to_id[tuple(second[s] for s in first)]
                    for second in functions
                ]
                for first in functions
            ],
            np.uint8,
        )
        self._function_of = np.array(
            [function_to_id[transition] for transition in transitions], np.uint8
        )
        self._starts_piece = transition_table[..., 1].astype(bool).ravel()

    def _classify(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        is_last_blank = char_classes == BLANK
        is_last_blank[:-1] &= char_classes[1:] != BLANK
        is_last_blank[offsets[offsets > 0] - 1] = False
        positions = np.flatnonzero(is_last_blank)
        char_classes[positions] = np.where(
            code_points[positions] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        quote_positions = np.flatnonzero(code_points == ord("'"))
        chars_remaining = (
            offsets[np.searchsorted(offsets, quote_positions, "right")]
            - quote_positions
            - 1
        )
        for suffix in CONTRACTIONS:
            matches = quote_positions[chars_remaining >= len(suffix)]
            for distance, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + distance] == ord(letter)]
            char_classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        return char_classes

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as slices of the input bytes, and the offsets of each text's pieces."""
        code_points, offsets = to_code_points(texts)
        char_classes = self._classify(code_points, offsets)
        text_starts = offsets[offsets < len(code_points)]
        function_ids = self._function_of.take(char_classes)
        function_ids[text_starts] = self._product[FRESH, function_ids[text_starts]]
        prev_states = np.roll(prefix_scan(function_ids, self._product), 1)
        prev_states[text_starts] = FRESH
        piece_starts = np.flatnonzero(
            self._starts_piece.take(char_classes * np.uint8(len(STATES)) + prev_states)
        )
        data, _ = flatten_bytes(texts)
        byte_starts = np.flatnonzero((data & 0xC0) != 0x80)[piece_starts]
        pieces = to_binary_array(data, np.append(byte_starts, len(data)))
        return pieces, np.searchsorted(piece_starts, offsets)
