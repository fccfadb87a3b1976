"""A positive-unlabelled (PU) text quality classifier that needs no negative examples.

It learns from trusted positives and the unlabelled corpus by minimising the non-negative unbiased
risk of Kiryo et al. (NeurIPS 2017). The required class prior (the fraction of good documents) is
estimated by the best-bin method of Garg et al. (NeurIPS 2021).

Both the prior and the risk are computed over all documents. A sample is used only for the steps
between full passes, as in variance-reduced gradient descent, so a few passes are enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.arrays import to_binary_array, flatten_bytes, sigmoid
from reelscope.llm.frames import map_partitions, text_of, with_computed_columns
from reelscope.llm.text_form import N_FEATURES, character_classes, extract_form_features
from reelscope.llm.training import sample_values
from reelscope.operators.lineage import materialize_to_storage
from reelscope.session import run_concurrently

THRESHOLD = 0.5
MAX_EXAMPLES = 10_000
PASSES, STEPS_PER_PASS = 2, 150
L2_PENALTY = 0.03
N_PRIOR_THRESHOLDS = 50
# Added to each feature's standard deviation, so standardising does not inflate rare features.
MIN_SCALE = 0.02

# Corpus sums use fixed-point multiples of this unit, so they do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-18

# A statistic maps rows of features to rows of values; an average gives their mean over the corpus.
Statistic = Callable[[np.ndarray], np.ndarray]
Average = Callable[[Statistic], np.ndarray]


def _margins(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute per-row margins that, unlike a matrix product, are bit-identical in any batch."""
    return (rows * weights).sum(axis=1)


def _negative_class_loss(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each row's sigmoid loss for a negative label, followed by its gradient."""
    loss = sigmoid(_margins(rows, weights))[:, None]
    return np.hstack([loss, loss * (1 - loss) * rows])


def _mean_loss(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    loss = sigmoid(rows @ weights)
    return np.append(loss.sum(), loss * (1 - loss) @ rows) / len(rows)


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with learning rate decay and an L2 penalty, excluding the intercept (last weight)."""
    first_moment, second_moment = np.zeros((2, len(weights)))
    l2_penalties = np.append(np.full(len(weights) - 1, L2_PENALTY), 0)
    for step in range(1, STEPS_PER_PASS + 1):
        grad = gradient_fn(weights) + l2_penalties * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - 0.05 * (1 - step / STEPS_PER_PASS) * direction
    return weights


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive against unlabelled rows."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        p = sigmoid(-(positive @ weights))
        u = sigmoid(unlabelled @ weights)
        return u @ unlabelled / len(u) - p @ positive / len(p)

    return _minimise_with_adam(compute_gradient, np.zeros(positive.shape[1]))


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, corpus_mean: Average
) -> float:
    """Estimate the fraction of positives in the corpus.

    A model fitted on each half of the positives scores the held-out half and the corpus. Above a
    threshold that excludes all negatives, the fraction of the corpus divided by the fraction of
    positives is the prior. Uses the threshold with the lowest upper confidence bound on that ratio.
    """
    fold_weights = [
        _fit_logistic_regression(positive[fold::2], unlabelled[fold::2])
        for fold in (0, 1)
    ]
    held_out_margins = [
        _margins(positive[1 - fold :: 2], fold_weights[fold]) for fold in (0, 1)
    ]
    thresholds = [
        np.quantile(margins, np.arange(N_PRIOR_THRESHOLDS) / N_PRIOR_THRESHOLDS)
        for margins in held_out_margins
    ]

    def meets_thresholds(rows: np.ndarray) -> np.ndarray:
        return np.hstack(
            [_margins(rows, w)[:, None] >= t for w, t in zip(fold_weights, thresholds)]
        )

    corpus_rates = corpus_mean(meets_thresholds).reshape(2, N_PRIOR_THRESHOLDS)
    positive_rates = np.array(
        [(m[:, None] >= t).mean(axis=0) for m, t in zip(held_out_margins, thresholds)]
    )
    best_bins = ((corpus_rates + 4 / np.sqrt(len(positive))) / positive_rates).argmin(
        axis=1
    )
    return float(
        np.clip((corpus_rates / positive_rates)[[0, 1], best_bins].mean(), 0.01, 0.99)
    )


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, corpus_mean: Average, prior: float
) -> np.ndarray:
    """Fit linear weights by minimising the non-negative PU risk with sigmoid loss.

    The negative-class risk is the corpus risk minus the positives' contribution. An estimate below
    zero indicates overfitting, so the step switches to gradient ascent. Each pass measures the
    difference in loss and gradient between the corpus and the sample, and corrects for it.
    """

    def compute_gradient(
        correction: np.ndarray | float, weights: np.ndarray
    ) -> np.ndarray:
        positive_term = prior * _mean_loss(weights, positive)
        negative_risk, *grad = (
            _mean_loss(weights, unlabelled) + correction - positive_term
        )
        return np.negative(grad) if negative_risk < 0 else grad - positive_term[1:]

    weights = _minimise_with_adam(
        partial(compute_gradient, 0.0), _fit_logistic_regression(positive, unlabelled)
    )
    for _ in range(PASSES):
        correction = corpus_mean(partial(_negative_class_loss, weights)) - _mean_loss(
            weights, unlabelled
        )
        weights = _minimise_with_adam(partial(compute_gradient, correction), weights)
    return weights


def _pack_features(classes: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    features = extract_form_features(classes, texts).astype(np.float32)
    return [to_binary_array(features.ravel(), np.arange(len(texts) + 1) * N_FEATURES)]


def _unpack_features(features: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(features)[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
        .astype(np.float64)
    )


def _corpus_average(features_df: DataFrame, statistic: Statistic) -> np.ndarray:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            quantised = np.rint(
                statistic(_unpack_features(batch["features"])) / _FIXED_POINT_UNIT
            ).astype(np.int64)
            yield [
                np.arange(quantised.shape[1] + 1),
                np.append(quantised.sum(axis=0), len(quantised)),
            ]

    partial_sums = map_partitions(
        features_df.select("features"), sum_batches, "at long, total long"
    )
    totals = (
        partial_sums.groupBy("at")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("at")
    )
    *sums, count = totals["total"].to_pylist()
    return np.array(sums) * _FIXED_POINT_UNIT / count


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model over surface text features, with the estimated positive class prior."""

    weights: np.ndarray
    intercept: float
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityModel:
        """Fit on ``docs`` (``doc_id``, ``text``), with each ``doc_id`` in ``trusted`` as a positive.

        Collects features for at most ``max_examples`` trusted documents, with the same limit for
        the unlabelled sample. With fewer than four trusted documents, every score is 0.5.
        """
        featurise = partial(_pack_features, character_classes())
        texts = docs[["doc_id", "text"]]
        texts_with_features = with_computed_columns(
            texts, featurise, [text_of("text")], "features binary"
        )
        features_df = materialize_to_storage(texts_with_features.drop("text"))

        def sample_features(ids: DataFrame) -> np.ndarray:
            sample = sample_values(
                features_df, "features", ids.select("doc_id"), max_examples
            ).toArrow()
            return _unpack_features(
                sample.sort_by("doc_id")["features"].combine_chunks()
            )

        samples = run_concurrently(
            docs.sparkSession,
            partial(sample_features, trusted),
            partial(sample_features, features_df),
        )
        if len(samples[0]) < 4:
            return cls(np.zeros(N_FEATURES), 0.0, 0.5)
        mean, mean_square = np.split(
            _corpus_average(features_df, lambda x: np.hstack([x, x * x])), 2
        )
        scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + MIN_SCALE

        def standardise(rows: np.ndarray) -> np.ndarray:
            return np.column_stack([(rows - mean) / scale, np.ones(len(rows))])

        def corpus_mean(statistic: Statistic) -> np.ndarray:
            return _corpus_average(
                features_df, lambda rows: statistic(standardise(rows))
            )

        positive, unlabelled = map(standardise, samples)
        prior = estimate_prior(positive, unlabelled, corpus_mean)
        *weights, intercept = minimise_risk(positive, unlabelled, corpus_mean, prior)
        return cls(weights / scale, intercept - mean @ (weights / scale), prior)

    def score(
        self, df: DataFrame, text_col: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add or replace the column ``name`` with a quality score from 0 to 1 (higher is better).

        Texts are not truncated. Null text is scored as empty text, whose features are all 0, and
        identical texts get identical scores. Preserves all rows and requires no shuffle.
        """
        classes = character_classes()
        weights = self.weights
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                sigmoid(
                    _margins(extract_form_features(classes, texts), weights) + intercept
                )
            ]

        return with_computed_columns(
            df, score_batch, [text_of(text_col)], f"`{name}` double"
        )
