"""Scores texts for toxicity after deobfuscation.

Toxicity depends on a small number of words, so the model first learns markers: words and prefixes
(stems) that are strongly overrepresented in toxic examples. A logistic regression then scores each
text from the weighted count and density of words that match a marker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, zeroifnull

from reelscope.llm.arrays import (
    to_code_points,
    deduplicate_within_rows,
    to_list_array,
    offsets_to_row_indices,
    find_runs,
    sigmoid,
    hash_spans,
)
from reelscope.llm.deobfuscation import Deobfuscator
from reelscope.llm.frames import text_of, with_computed_columns
from reelscope.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from reelscope.llm.training import sample_texts
from reelscope.operators.lineage import materialize_to_storage

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_MARKERS = 50_000
STEM_LENGTHS = (4, 5, 6, 7)
# Per-text cap on a stem's frequency, which is the number of distinct words with that stem.
MAX_TERM_FREQUENCY = 4
# Prior odds that a feature is a marker, and the fraction of a marker's occurrences that are toxic.
MARKER_ODDS, MARKER_PURITY = 1e-3, 0.9
MIN_LOG_ODDS = -2.0
# Density is per 100 distinct words. Add this to the word count to avoid extremes for short texts.
LENGTH_SMOOTHING = 20
PENALTY, NEWTON_STEPS = 0.1, 50

_FAMILY_KEYS, _FAMILY_WORDS = 8, 5


def _hash_word_features(
    decoder: Deobfuscator, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words and stems of the deobfuscated texts.

    Returns a feature matrix with one row per distinct word, each text's indices into that matrix,
    and the per-text offsets of those indices. A stem feature is 0 if the word is too short.
    """
    code_points, offsets = to_code_points(decoder.restore(texts))
    starts, ends = find_runs(decoder.is_letter(code_points), offsets)
    word_ids, word_hashes = pd.factorize(hash_spans(code_points, starts, ends))
    span_indices = np.empty(len(word_hashes), np.int64)
    span_indices[word_ids] = np.arange(len(word_ids))
    features = np.zeros((len(word_hashes), len(STEM_LENGTHS) + 1), np.uint64)
    features[:, 0] = word_hashes
    for column, stem_length in enumerate(STEM_LENGTHS, 1):
        eligible_ids = np.flatnonzero(
            ends[span_indices] - starts[span_indices] >= stem_length
        )
        stem_starts = starts[span_indices[eligible_ids]]
        features[eligible_ids, column] = ~hash_spans(
            code_points, stem_starts, stem_starts + stem_length
        )
    return features.view(np.int64), *deduplicate_within_rows(
        word_ids, np.searchsorted(starts, offsets)
    )


def _extract_features(decoder: Deobfuscator, texts: pa.Array) -> list[pa.Array]:
    """Return each text's features, repeated according to their capped term frequency."""
    features, word_ids, offsets = _hash_word_features(decoder, texts)
    feature_ids, unique_features = pd.factorize(features.ravel())
    keys = (
        offsets_to_row_indices(offsets)[:, None] << 32
        | feature_ids.reshape(features.shape)[word_ids]
    )
    keys, counts = np.unique(keys[features[word_ids] != 0], return_counts=True)
    keys = np.repeat(keys, np.minimum(counts, MAX_TERM_FREQUENCY))
    feature_offsets = np.searchsorted(keys >> 32, np.arange(len(offsets)))
    return [to_list_array(unique_features[keys & 0xFFFFFFFF], feature_offsets)]


def _near_duplicate_keys(texts: pa.Array) -> list[pa.Array]:
    signatures = compute_signatures(
        *compute_shingle_sets(texts, _FAMILY_WORDS), _FAMILY_KEYS
    )
    keys = compute_band_keys(signatures, _FAMILY_KEYS).ravel()
    return [to_list_array(keys, np.arange(len(texts) + 1) * _FAMILY_KEYS)]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples within each label so they do not inflate feature counts."""
    examples = materialize_to_storage(
        with_computed_columns(
            examples, _near_duplicate_keys, ["text"], "family array<long>"
        )
    )
    keys_df = examples.select("doc_id", "label", explode("family").alias("key"))
    min_ids_df = keys_df.groupBy("label", "key").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids_df = (
        min_ids_df.groupBy("doc_id").count().where(col("count") == _FAMILY_KEYS)
    )
    return examples.join(
        broadcast(materialize_to_storage(canonical_ids_df)), "doc_id", "left_semi"
    )


def _log_odds(
    toxic_count: Column | np.ndarray, total_count: Column | np.ndarray, base_rate: float
) -> Column | np.ndarray:
    """Return the log odds that a feature is a marker.

    ``base_rate`` is the fraction of all feature occurrences that come from toxic examples.
    """
    toxic_ratio = MARKER_PURITY / base_rate
    clean_ratio = (1 - MARKER_PURITY) / (1 - base_rate)
    return (
        math.log(MARKER_ODDS)
        + toxic_count * math.log(toxic_ratio)
        + (total_count - toxic_count) * math.log(clean_ratio)
    )


@dataclass(frozen=True, eq=False)
class MarkerCounts:
    """Toxic (``toxic``) and total (``votes``) counts of candidate markers, indexed by feature."""

    decoder: Deobfuscator
    counts: pd.DataFrame
    toxic_share: float

    def measure(
        self, texts: pa.Array, labels: pa.Array | None = None
    ) -> list[np.ndarray]:
        """Return the log-scaled weighted count and density of marker words in each text.

        Pass ``labels`` for training texts to exclude each text's own contribution to the counts
        (leave-one-out), which prevents target leakage.
        """
        features, word_ids, offsets = _hash_word_features(self.decoder, texts)
        matches = self.counts.index.get_indexer(features.ravel()).reshape(
            features.shape
        )
        matched_words = np.flatnonzero((matches >= 0).any(axis=1)[word_ids])
        rows = offsets_to_row_indices(offsets)[matched_words]
        matches = matches[word_ids[matched_words]]
        word_indices = np.nonzero(matches >= 0)[0]
        marker_ids = matches[matches >= 0]
        toxic_count, total_count = (
            self.counts[["toxic", "votes"]].to_numpy(np.int64)[marker_ids].T
        )
        if labels is not None:
            row_marker_keys = rows[word_indices] << 32 | marker_ids
            _, inverse, frequencies = np.unique(
                row_marker_keys, return_inverse=True, return_counts=True
            )
            own_count = np.minimum(frequencies, MAX_TERM_FREQUENCY)[inverse]
            toxic_count = (
                toxic_count - own_count * labels.to_numpy()[rows[word_indices]]
            )
            total_count = total_count - own_count
        word_scores = np.zeros(len(matched_words))
        posterior = sigmoid(_log_odds(toxic_count, total_count, self.toxic_share))
        np.maximum.at(
            word_scores, word_indices, posterior * toxic_count / (total_count + 0.5)
        )
        weighted_count = np.bincount(rows, word_scores**2, len(texts))
        return [
            np.log1p(weighted_count),
            np.log1p(100 * weighted_count / (np.diff(offsets) + LENGTH_SMOOTHING)),
        ]


def _count_markers(
    decoder: Deobfuscator, examples: DataFrame, max_markers: int
) -> MarkerCounts:
    features_df = with_computed_columns(
        examples, partial(_extract_features, decoder), ["text"], "features array<long>"
    )
    counts_df = materialize_to_storage(
        features_df.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), count("*").alias("votes"))
    )
    toxic_count, total_count = counts_df.agg(
        *(zeroifnull(F.sum(name)) for name in ("toxic", "votes"))
    ).first()
    base_rate = (toxic_count + 1) / (total_count + 2)
    log_odds = _log_odds(col("toxic"), col("votes"), base_rate)
    candidates_df = counts_df.where((log_odds > MIN_LOG_ODDS) & (col("toxic") > 0))
    top_markers_df = candidates_df.orderBy(log_odds.desc(), "feature").limit(
        max_markers
    )
    return MarkerCounts(
        decoder, top_markers_df.toArrow().to_pandas().set_index("feature"), base_rate
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using the damped Newton method."""
    weights = np.zeros(features.shape[1])
    ridge = PENALTY * np.eye(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, (probs - labels) @ features + ridge @ weights
        )
    return weights


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Toxicity classifier with weights for marker count, marker density and the intercept."""

    markers: MarkerCounts
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_markers: int = MAX_MARKERS,
    ) -> ToxicityModel:
        """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0/1 ``label``).

        The deobfuscator's language model is fitted on all documents. Markers and weights use at
        most ``max_examples`` labelled documents. With no labelled documents, every score is 0.5.
        """
        examples = _drop_near_duplicates(
            sample_texts(docs, labels.select("doc_id", "label"), max_examples)
        )
        markers = _count_markers(Deobfuscator.fit(docs), examples, max_markers)
        schema = "amount double, density double"
        features_df = with_computed_columns(
            examples, markers.measure, ["text", "label"], schema
        )
        train_table = features_df.drop("text", "family").toArrow().sort_by("doc_id")
        features = np.column_stack(
            [train_table["amount"], train_table["density"], np.ones(len(train_table))]
        )
        return cls(
            markers, _fit_logistic_regression(features, train_table["label"].to_numpy())
        )

    def score(
        self, df: DataFrame, text_col: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add or replace the column ``name`` with the probability that the text is toxic.

        Texts are not truncated, and identical texts get identical scores. Null or empty text gets
        the same score as text with no markers. Preserves all rows and does not shuffle.
        """
        markers, (count_weight, density_weight, intercept) = self.markers, self.weights

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            log_count, log_density = markers.measure(texts)
            return [
                sigmoid(
                    count_weight * log_count + density_weight * log_density + intercept
                )
            ]

        return with_computed_columns(
            df, score_batch, [text_of(text_col)], f"`{name}` double"
        )
