"""Detects secrets with regex rules and a statistical test for random-looking strings.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A run of token characters is flagged if the log-likelihood ratio favours the
random model, which catches keys with no recognisable prefix or variable name.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    explode,
    initcap,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from reelscope.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    find_runs,
)
from reelscope.llm.frames import text_of, unique_column_name, with_computed_columns
from reelscope.llm.markov import count_ngrams, ngram_indices, smoothed
from reelscope.llm.training import sample_texts

# Rule name -> (regex whose only capture group is the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MODEL_KIND = "random"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
MARKOV_ORDER = 2
# Weight for interpolating each model with the other, so no single character dominates the score.
SMOOTHING_WEIGHT = 0.002
# Weight of the character-class model (case, digits, separators) within the identifier model.
# This component is independent of the corpus's spelling.
CHAR_CLASS_WEIGHT = 0.3
# Longer runs are scored by their most random window of this length, to detect keys inside paths.
WINDOW_LENGTH = 24
SAMPLE_DOCUMENTS = 1_000
GENERATED_SAMPLES = 30_000

_ALPHABET_SIZE = len(TOKEN_CHARACTERS) + 1
_SYMBOLS = np.array(
    [TOKEN_CHARACTERS.find(chr(code_point)) + 1 for code_point in range(128)], np.uint8
)
# Character class of each symbol: padding, lowercase, uppercase, digit, plus sign or separator.
_CHAR_CLASSES = np.repeat(np.arange(6), [1, 26, 26, 10, 1, 3])
# Fixed-point scale for log-likelihood ratios. Integer sums are independent of batching.
_UNITS_PER_BIT = 1024


def _choose_option(selector: Column, *options: Column) -> Column:
    option_index = pmod(selector, len(options))
    return coalesce(
        *(when(option_index == i, option) for i, option in enumerate(options))
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) for an unlabelled corpus.

    Positive samples are hashes in common key encodings. Negative samples are numbers, plus words
    from up to ``max_documents`` documents joined using common identifier naming conventions.
    """
    seed = col("id")
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(
        *(conv(substring(digest, start, 15), 16, 36) for start in (1, 16, 31))
    )
    url_safe = translate(base64, "+/", "-_")
    letters = regexp_replace(base64, "[^A-Za-z]", "")
    uuid = regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    encodings = [
        digest,
        upper(digest),
        uuid,
        base64,
        url_safe,
        letters,
        base36,
        lower(base36),
    ]
    key = _choose_option(seed, *encodings)
    seeds_df = docs.sparkSession.range(GENERATED_SAMPLES)
    keys_df = seeds_df.select(
        substring(key, 1, 32).alias("sample"), lit(True).alias("is_random")
    )
    digits = xxhash64(seed).cast("string")
    grouped_digits = regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3_")
    numbers_df = seeds_df.select(
        _choose_option(seed, digits, grouped_digits), lit(False)
    )

    texts_df = sample_texts(docs, docs.select("doc_id"), max_documents)
    phrases = regexp_extract_all(
        "text", lit(r"(?<![A-Za-z0-9])(?:[A-Za-z]++(?!\d) ?){1,3}"), 0
    )
    words = split(lower(trim("phrase")), " ")
    style = xxhash64("doc_id", "phrase")
    snake_case = array_join(words, "_")
    identifier = _choose_option(
        style,
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        upper(snake_case),
        array_join(transform(words, initcap), ""),
        concat(snake_case, pmod(style, 100).cast("string"), lit("/"), words[0]),
    )
    phrases_df = texts_df.select("doc_id", explode(phrases).alias("phrase"))
    return keys_df.union(numbers_df).union(phrases_df.select(identifier, lit(False)))


def _labelled_ngram_indices(samples: pa.Array, is_random: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(samples)
    ngram_ids = ngram_indices(
        _SYMBOLS.take(code_points, mode="clip"), offsets, _ALPHABET_SIZE, MARKOV_ORDER
    )
    return ngram_ids + is_random.to_numpy()[
        offsets_to_row_indices(offsets)
    ] * _ALPHABET_SIZE ** (MARKOV_ORDER + 1)


def _fit_char_class_model(counts: np.ndarray) -> np.ndarray:
    """Fit a Markov model over character classes, with uniform probability within each class."""
    for _ in range(counts.ndim):
        counts = np.tensordot(
            counts, np.eye(_CHAR_CLASSES.max() + 1)[_CHAR_CLASSES], (0, 0)
        )
    return (
        smoothed(counts)[np.ix_(*[_CHAR_CLASSES] * counts.ndim)]
        / np.bincount(_CHAR_CLASSES)[_CHAR_CLASSES]
    )


@dataclass(frozen=True, eq=False)
class SecretScanner:
    """Detects and redacts secrets using regex rules and fitted log-likelihood ratios.

    The models flag a run of at least ``min_length`` token characters if its log-likelihood ratio
    reaches ``min_bits`` per character. Keys made up only of lowercase letters are missed because
    they resemble foreign words.
    """

    ratios: np.ndarray
    min_length: int = 16
    min_bits: float = 1.25

    @classmethod
    def fit(cls, samples: DataFrame, **thresholds: float) -> SecretScanner:
        """Train both models on ``sample`` and ``is_random``. Rows without a label are ignored."""
        labelled_df = samples.select(
            text_of("sample"), col("is_random").cast("int").alias("label")
        )
        shape = (2, *[_ALPHABET_SIZE] * (MARKOV_ORDER + 1))
        counts = count_ngrams(
            labelled_df.filter(isnotnull("label")), _labelled_ngram_indices, shape
        )
        identifier_probs, random_probs = map(smoothed, counts)
        identifier_probs += CHAR_CLASS_WEIGHT * (
            _fit_char_class_model(counts[0]) - identifier_probs
        )
        adjustment = SMOOTHING_WEIGHT * (identifier_probs - random_probs)
        log_ratios = np.log2(
            (random_probs + adjustment) / (identifier_probs - adjustment)
        )
        return cls(
            np.rint(log_ratios * _UNITS_PER_BIT).astype(np.int16).ravel(), **thresholds
        )

    def scan(
        self, df: DataFrame, text_col: str = "text", with_names: bool = False
    ) -> DataFrame:
        """Add or replace ``secrets``, an array of ``kind``, ``start`` and exclusive ``end`` spans.

        Positions are in code points. Spans are sorted by start, then by kind in ``RULES`` order,
        with model detections last. Model detections that duplicate a rule's span are omitted. Null
        or empty text yields an empty array. Preserves all rows, including duplicates, and does not
        shuffle.

        An assignment's span covers only its value, or the full match if ``with_names`` is set.
        """
        inputs = [text_of(text_col)]
        schema = f"secrets {SPANS_TYPE}"
        return with_computed_columns(
            df, lambda texts: [self._spans(texts, with_names)], inputs, schema
        )

    def redact(
        self, df: DataFrame, text_col: str = "text", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each secret with ``mask``, merging overlapping spans. Null texts stay null."""

        def redact_batch(texts: pa.Array) -> list[list[str | None]]:
            text_spans = zip(texts, self._spans(texts))
            return [
                [
                    _mask_spans(text.as_py(), spans, mask) if spans else None
                    for text, spans in text_spans
                ]
            ]

        redacted_col = unique_column_name(df, "_masked")
        redacted_df = with_computed_columns(
            df, redact_batch, [text_of(text_col)], f"{redacted_col} string"
        )
        return redacted_df.withColumn(text_col, coalesce(redacted_col, text_col)).drop(
            redacted_col
        )

    def _spans(
        self, texts: pa.Array, with_names: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        rule_spans = set()
        for kind, (pattern, min_length) in RULES.items():
            # Prefilter with Arrow's regex engine, which is much faster than a backtracking search.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    if len(match[1]) >= min_length:
                        spans_by_row[row].append(
                            (kind, *match.span(0 if with_names else 1))
                        )
                        rule_spans.add((row, *match.span(1)))
        for row, start, end in zip(*self._random_runs(texts)):
            if (row, start, end) not in rule_spans:
                spans_by_row[row].append((MODEL_KIND, start, end))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _random_runs(self, texts: pa.Array) -> list[list[int]]:
        """Return the row indices, starts and ends of the runs classified as random."""
        code_points, offsets = to_code_points(texts)
        symbols = _SYMBOLS.take(code_points, mode="clip")
        starts, ends = find_runs(symbols > 0, offsets)
        is_candidate = ends - starts >= self.min_length
        starts, lengths = starts[is_candidate], (ends - starts)[is_candidate]
        run_offsets = lengths_to_offsets(lengths)
        ngram_ids = ngram_indices(
            symbols[ranges(starts, lengths)], run_offsets, _ALPHABET_SIZE, MARKOV_ORDER
        )
        prefix_sums = lengths_to_offsets(self.ratios[ngram_ids].astype(np.int64))
        widths = np.minimum(lengths, WINDOW_LENGTH)
        n_windows = lengths - widths + 1
        window_starts = ranges(run_offsets[:-1], n_windows)
        run_ids = offsets_to_row_indices(lengths_to_offsets(n_windows))
        window_scores = (
            prefix_sums[window_starts + widths[run_ids]] - prefix_sums[window_starts]
        )
        flagged_runs = np.unique(
            run_ids[window_scores >= widths[run_ids] * self.min_bits * _UNITS_PER_BIT]
        )
        rows = np.searchsorted(offsets, starts[flagged_runs], "right") - 1
        starts = starts[flagged_runs] - offsets[rows]
        return [
            rows.tolist(),
            starts.tolist(),
            (starts + lengths[flagged_runs]).tolist(),
        ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
