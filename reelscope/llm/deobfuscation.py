"""Decodes leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each suspicious span of text is expanded into a lattice whose arcs are candidate decodings with
channel costs. Viterbi decoding finds the path that minimizes the channel cost plus the cost under a
character language model of the corpus. The literal text is also a path, so ``mp3`` is preserved
while ``1d10t`` is decoded. Obfuscations may be combined, as in ``l 0 0 o s e r``. Text outside
these spans is only normalized to unstyled lowercase.
"""

from __future__ import annotations

import io
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelscope.llm.arrays import (
    build_code_point_table,
    to_code_points,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from reelscope.llm.frames import text_of, with_computed_columns
from reelscope.llm.markov import count_ngrams, ngram_indices, smoothed

# The letters that each leetspeak character may stand for.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Cyrillic and Greek homoglyphs, mapped to the Latin letters they resemble.
HOMOGLYPHS = {
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER DZE}": "s",
    "\N{CYRILLIC SMALL LETTER HA}": "x",
    "\N{CYRILLIC SMALL LETTER U}": "y",
    "\N{GREEK SMALL LETTER ALPHA}": "a",
    "\N{GREEK SMALL LETTER IOTA}": "i",
    "\N{GREEK SMALL LETTER OMICRON}": "o",
}
# Inclusive code point ranges of circled, full-width and mathematical letters.
STYLED_RANGES = (
    (0x24B6, 0x24E9),
    (0xFF21, 0xFF3A),
    (0xFF41, 0xFF5A),
    (0x1D400, 0x1D6A3),
)
# An asterisk inside a word may mask one of these.
VOWELS = "aeiou"
# Characters that may be inserted between letters, including soft hyphens and zero-width characters.
SEPARATORS = " .-_*\u00ad\u200b\u200c\u200d\u2060"
MAX_GAP_LENGTH = 3

# Channel costs, as negative log probabilities in nats.
SUBSTITUTED = 1.5
LITERAL = 9.0
LITERAL_SUFFIX = 2.0
SPACED_OUT = 0.0
BREAK_AMONG_SPACED = 2.5
SPLIT_WORD = 5.0
STRETCHED, DOUBLED = 1.0, 6.0
# A double letter is flagged as suspicious if its language model cost exceeds this threshold.
UNUSUAL_DOUBLE_PENALTY = 9.0

MARKOV_ORDER = 3
# Symbol 0 is any non-letter, 1 to 26 are a to z, and other letters share the remaining symbols.
ALPHABET_SIZE = 32
CACHED_STRETCHES, CACHED_LENGTH = 100_000, 64

_GAP_PATTERN = re.compile(f"[{re.escape(SEPARATORS)}]+")
_GAP_OR_RUN_PATTERN = re.compile(rf"{_GAP_PATTERN.pattern}|(.)\1*")
_SUBSTITUTIONS = LEET | HOMOGLYPHS
_STYLED_PATTERN = "|".join(
    f"[{chr(first)}-{chr(last)}]" for first, last in STYLED_RANGES
)
_STYLED_TO_PLAIN = {
    code_point: unicodedata.normalize("NFKC", chr(code_point))
    for first, last in STYLED_RANGES
    for code_point in range(first, last + 1)
}
_N_CONTEXTS = ALPHABET_SIZE**MARKOV_ORDER
_LETTER, _LEET, _SEPARATOR = 1, 2, 3


class _Arc(NamedTuple):
    """A candidate decoding and its cost. If ``after`` is set, the arc must follow that letter."""

    reading: str
    cost: float
    after: str = ""


def _normalize_texts(texts: pa.Array) -> pa.Array:
    is_styled = pc.match_substring_regex(texts, _STYLED_PATTERN)
    if is_styled.true_count:
        normalized = [
            text.translate(_STYLED_TO_PLAIN)
            for text in texts.filter(is_styled).to_pylist()
        ]
        texts = pc.replace_with_mask(texts, is_styled, pa.array(normalized, texts.type))
    return pc.utf8_lower(texts)


def _build_symbol_table() -> np.ndarray:
    letters = np.flatnonzero(build_code_point_table(pc.utf8_is_alpha))
    symbols = np.zeros(letters[-1] + 2, np.uint8)
    symbols[letters] = 27 + letters % (ALPHABET_SIZE - 27)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


def _gap_arcs(gap: str, is_spaced_out: bool) -> list[_Arc]:
    """Return arcs that decode a gap as a word boundary, an inserted separator or a masked vowel."""
    if is_spaced_out:
        return [_Arc(gap, BREAK_AMONG_SPACED), _Arc("", SPACED_OUT)]
    vowel_arcs = [_Arc(vowel, SUBSTITUTED) for vowel in VOWELS if gap == "*"]
    return [_Arc(gap, 0.0), _Arc("", SPLIT_WORD), *vowel_arcs]


def _run_arcs(
    run: str, context: str, double_cost: float, literal_cost: float
) -> list[_Arc]:
    """Return arcs that decode a run literally, as letters, or as a repeat of the previous letter.

    ``context`` holds the two characters before the run and the one after it, ignoring gaps.
    """
    count = len(run)
    substitutes = _SUBSTITUTIONS.get(run[0])
    letters, sub_cost = (substitutes, SUBSTITUTED) if substitutes else (run[0], 0.0)
    repeat_costs = {
        1: STRETCHED if count > 2 else double_cost,
        min(count, 2): STRETCHED,
        count: 0.0,
    }
    costs = {
        letter * n: sub_cost + cost
        for letter in letters
        for n, cost in repeat_costs.items()
    }
    if count <= MARKOV_ORDER:
        costs |= {
            "".join(spelling): sub_cost for spelling in product(letters, repeat=count)
        }
    if substitutes:
        costs[run] = literal_cost if run[0] in LEET else 0.0
    arcs = [_Arc(output, cost) for output, cost in costs.items()]
    before_previous, previous, following = (
        _SUBSTITUTIONS.get(char, char) for char in context
    )
    for letter in letters:
        if letter in previous:
            is_elongated = count > 1 or letter in before_previous + following
            arcs.append(
                _Arc(
                    "", sub_cost + (STRETCHED if is_elongated else double_cost), letter
                )
            )
    return arcs


def _build_lattice(span: str) -> Iterator[list[_Arc]]:
    """Yield the arcs for each gap and each run of identical characters, in order."""
    # An obfuscation that recurs within a span is likely deliberate.
    double_cost = STRETCHED if sum(a == b for a, b in pairwise(span)) > 2 else DOUBLED
    literal_cost = (
        LITERAL_SUFFIX if LEET.keys().isdisjoint(span.rstrip(span[-1])) else LITERAL
    )
    padded = f"  {span}  "
    gapless = f"  {_GAP_PATTERN.sub('', span)} "
    cursor = 0
    for match in _GAP_OR_RUN_PATTERN.finditer(span):
        run = match[0]
        if run[0] in SEPARATORS:
            outer_chars = padded[match.start()], padded[match.end() + 3]
            yield _gap_arcs(run, all(char in SEPARATORS for char in outer_chars))
        else:
            context = gapless[cursor : cursor + 2] + gapless[cursor + 2 + len(run)]
            yield _run_arcs(run, context, double_cost, literal_cost)
            cursor += len(run)


def _path_to_text(path: tuple | None) -> str:
    outputs = []
    while path:
        output, path = path
        outputs.append(output)
    return "".join(reversed(outputs))


def _exclamation_mask(
    code_points: np.ndarray, char_types: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the indices where ``!`` is punctuation: no word follows, directly or spaced out."""
    starts, ends = find_runs(code_points == ord("!"), offsets)
    rows = np.searchsorted(offsets, starts, "right")

    def has_type(indices: np.ndarray, *expected_types: int) -> np.ndarray:
        in_bounds = (offsets[rows - 1] <= indices) & (indices < offsets[rows])
        return in_bounds & np.isin(
            char_types.take(indices, mode="clip"), expected_types
        )

    is_isolated = (ends - starts == 1) & ~has_type(starts - 1, _LETTER, _LEET)
    is_spaced_out = (
        is_isolated & has_type(ends, _SEPARATOR) & has_type(ends + 1, _LETTER, _LEET)
    )
    is_punctuation = ~(is_spaced_out | has_type(ends, _LETTER, _LEET))
    return ranges(starts[is_punctuation], (ends - starts)[is_punctuation])


def _mixed_script_mask(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of homoglyphs adjacent to a Latin letter in the same text."""
    indices = np.flatnonzero(code_points >= ord(min(HOMOGLYPHS)))
    indices = indices[np.isin(code_points[indices], list(map(ord, HOMOGLYPHS)))]
    adjacent = code_points.take([indices - 1, indices + 1], mode="clip")
    is_latin = (
        (adjacent >= ord("a"))
        & (adjacent <= ord("z"))
        & ~np.isin([indices, indices + 1], offsets)
    )
    return indices[is_latin.any(axis=0)]


def _continuation_mask(
    code_points: np.ndarray,
    char_types: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    word_offsets: np.ndarray,
) -> np.ndarray:
    """Flag words that continue the previous word's span. ``word_offsets`` delimits the texts."""
    gap_first = ends[:-1]
    gap_last = starts[1:] - 1
    is_single_char = ends - starts == 1
    has_short_gap = np.zeros(len(starts) + 1, bool)
    has_short_gap[1:-1] = gap_last - gap_first < MAX_GAP_LENGTH
    for step in range(MAX_GAP_LENGTH):
        has_short_gap[1:-1] &= (
            char_types[np.minimum(gap_first + step, gap_last)] == _SEPARATOR
        )
    has_short_gap[word_offsets] = False
    is_spaced_out = has_short_gap.copy()
    has_joiner = has_short_gap
    is_spaced_out[1:-1] &= is_single_char[1:] & is_single_char[:-1]
    has_joiner[1:-1] &= (gap_first == gap_last) & (code_points[gap_first] != ord(" "))
    return has_joiner | (
        is_spaced_out & (np.roll(is_spaced_out, 1) | np.roll(is_spaced_out, -1))
    )


class Deobfuscator:
    """A noisy-channel decoder backed by a character language model."""

    def __init__(self, symbols: np.ndarray, probabilities: np.ndarray):
        self._symbols = symbols
        costs = -np.log(probabilities).astype(np.float32)
        # Treat consecutive non-letters as a single word boundary.
        costs[..., 0, 0] = 0
        self._costs = costs.ravel()
        self._kinds = (symbols > 0).astype(np.uint8)
        self._kinds[list(map(ord, LEET))] = _LEET
        self._kinds[list(map(ord, SEPARATORS))] = _SEPARATOR
        self._decoded: dict[str, str] = {}

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text") -> Deobfuscator:
        """Fit the character language model on all texts. No labels are required."""
        symbols = _build_symbol_table()

        def extract_ngrams(texts: pa.Array) -> np.ndarray:
            code_points, offsets = to_code_points(pc.utf8_lower(texts))
            return ngram_indices(
                symbols.take(code_points, mode="clip"),
                offsets,
                ALPHABET_SIZE,
                MARKOV_ORDER,
            )

        counts = count_ngrams(
            docs.select(text_of(text_col)),
            extract_ngrams,
            (ALPHABET_SIZE,) * (MARKOV_ORDER + 1),
        )
        return cls(symbols, smoothed(counts))

    def with_restored(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``restored``, the decoded lowercase text. Nulls become empty strings."""
        inputs = [text_of(text_col)]
        return with_computed_columns(
            df, lambda texts: [self.restore(texts)], inputs, "restored string"
        )

    def is_letter(self, code_points: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the code points that are letters."""
        return self._symbols.take(code_points, mode="clip") > 0

    def restore(self, texts: pa.Array) -> pa.Array:
        """Decode an array of texts, which must not contain nulls."""
        normalized = _normalize_texts(texts)
        code_points, offsets = to_code_points(normalized)
        starts, ends = self._suspicious(code_points, offsets)
        restored = normalized.to_pylist()
        span_offsets = np.searchsorted(starts, offsets)
        for row in np.flatnonzero(np.diff(span_offsets)):
            row_spans = slice(*span_offsets[row : row + 2])
            text = restored[row]
            parts = []
            cursor = 0
            for start, end in zip(
                starts[row_spans] - offsets[row], ends[row_spans] - offsets[row]
            ):
                parts += [text[cursor:start], self._cached_decode(text[start:end])]
                cursor = end
            restored[row] = "".join(parts) + text[cursor:]
        return pa.array(restored, pa.large_string())

    def _suspicious(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of potentially obfuscated spans.

        A span must contain a letter. It is a word with leetspeak, mixed scripts or unusual repeats,
        word parts joined by a non-space separator, or three or more spaced-out characters.
        """
        char_types = self._kinds.take(code_points, mode="clip")
        char_types[_exclamation_mask(code_points, char_types, offsets)] = 0
        starts, ends = find_runs(
            (char_types == _LETTER) | (char_types == _LEET), offsets
        )

        def count_per_word(indices: np.ndarray) -> np.ndarray:
            return np.bincount(
                np.searchsorted(ends, indices, "right"), minlength=len(ends)
            )

        leet_counts = count_per_word(np.flatnonzero(char_types == _LEET))
        continues_span = _continuation_mask(
            code_points, char_types, starts, ends, np.searchsorted(starts, offsets)
        )
        anomalies = np.concatenate(
            [
                self._odd_repeats(code_points, offsets),
                _mixed_script_mask(code_points, offsets),
            ]
        )
        flagged = (
            (leet_counts + count_per_word(anomalies) > 0)
            | continues_span[1:]
            | continues_span[:-1]
        )
        first = np.flatnonzero(flagged & ~continues_span[:-1])
        last = np.flatnonzero(flagged & ~continues_span[1:])
        letter_offsets = lengths_to_offsets(ends - starts - leet_counts)
        has_letter = letter_offsets[last + 1] > letter_offsets[first]
        return starts[first[has_letter]], ends[last[has_letter]]

    def _odd_repeats(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of letters that complete a triple or a low-probability double."""
        indices = np.flatnonzero(code_points[1:] == code_points[:-1]) + 1
        pos_in_text = indices - offsets[np.searchsorted(offsets, indices, "right") - 1]
        ngrams = np.zeros(len(indices), np.int64)
        for lag in range(MARKOV_ORDER, -1, -1):
            symbols = self._symbols.take(
                code_points.take(indices - lag, mode="clip"), mode="clip"
            )
            ngrams = ngrams * ALPHABET_SIZE + symbols * (lag <= pos_in_text)
        is_triple = (pos_in_text > 1) & (
            code_points[indices - 2] == code_points[indices]
        )
        return indices[
            (pos_in_text > 0)
            & (symbols > 0)
            & (is_triple | (self._costs[ngrams] > UNUSUAL_DOUBLE_PENALTY))
        ]

    def _cached_decode(self, span: str) -> str:
        decoded = self._decoded.get(span) or self._decode(span)
        if len(span) <= CACHED_LENGTH and len(self._decoded) < CACHED_STRETCHES:
            self._decoded[span] = decoded
        return decoded

    def _decode(self, span: str) -> str:
        """Run Viterbi decoding on a span. States are model contexts; paths are linked lists."""
        symbol_table = self._symbols.data
        ngram_costs = self._costs.data
        max_index = len(self._symbols) - 1
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        prefix, word_end = io.StringIO(), [_Arc(" ", 0.0)]
        for arcs in chain(_build_lattice(span), [word_end]):
            next_states: dict[int, tuple[float, tuple]] = {}
            for output, channel_cost, after in arcs:
                symbols = [symbol_table[min(ord(char), max_index)] for char in output]
                for context, (cost, path) in states.items():
                    if after and context % ALPHABET_SIZE != symbol_table[ord(after)]:
                        continue
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = context * ALPHABET_SIZE + symbol
                        cost = cost + ngram_costs[ngram]
                        context = ngram % _N_CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (output, path)
            states = next_states
            if len(states) == 1:
                # All paths have converged, so flush the decoded prefix and drop its backpointers.
                ((context, (_, path)),) = states.items()
                prefix.write(_path_to_text(path))
                states = {context: (0.0, None)}
        _, path = min(states.values(), key=lambda candidate: candidate[0])
        return (prefix.getvalue() + _path_to_text(path))[:-1]
