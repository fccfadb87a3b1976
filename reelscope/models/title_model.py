"""Ridge regression of log views on every hashtag and title term.

The vocabulary grows with the data, so the weights are never collected or broadcast. They stay in
a DataFrame with one row per feature and are fitted by preconditioned conjugate gradients, with the
matrix-vector product implemented as a join against the sparse design matrix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    var_pop,
)

from reelscope.functions.text import terms, title_tags
from reelscope.models.dataset import LABEL
from reelscope.models.linear import INTERCEPT
from reelscope.operators.lineage import materialize, materialize_to_storage
from reelscope.operators.skew import HotKeys, LookupTable
from reelscope.operators.small import create_small_frame

MAX_ITERATIONS = 200

# An objective this small is floating-point noise, e.g. when all view counts are equal.
_EPSILON = 1e-24
_FEATURE_KEYS = ["kind", "word"]
_SCHEMA = "kind string, word string, video_count bigint, weight double"


def build_design_matrix(videos: DataFrame, stop_words: LookupTable) -> DataFrame:
    """Return the non-zero design matrix entries ``x``, each with its video's log views ``y``."""
    titles = videos.select("video_id", "title", log(LABEL).alias("y"))
    tags = titles.withColumn("word", explode(array_distinct(title_tags("title"))))
    words = stop_words.join(
        titles.withColumn("word", explode(terms("title"))), "word", "left_anti"
    )
    tokens = tags.withColumn("kind", lit("tag")).unionByName(
        words.withColumn("kind", lit("term"))
    )
    return tokens.groupBy("video_id", "y", *_FEATURE_KEYS).agg(
        count("*").cast("double").alias("x")
    )


class _NormalEquations:
    """Ridge normal equations, with features centred implicitly to keep the design matrix sparse.

    The solver state is a DataFrame with one row per feature.
    """

    def __init__(self, entries: DataFrame, n: int, penalty: float):
        self._entries = entries
        self._n = n
        self._penalty = penalty
        self._common = HotKeys(entries, _FEATURE_KEYS)

    def start(self, y_mean: float) -> DataFrame:
        """Return the initial solver state, with all weights set to 0."""
        x, n, zero = col("x"), self._n, lit(0.0)
        feature_stats = self._entries.groupBy(*_FEATURE_KEYS).agg(
            count("*").alias("video_count"),
            (F.sum(x) / n).alias("mean"),
            (F.sum(x * x) / n - F.pow(F.sum(x) / n, 2) + self._penalty).alias(
                "diagonal"
            ),
            (F.sum(x * (col("y") - y_mean)) / n).alias("target"),
        )
        initial_values = {"weight": zero, "direction": zero, "residual": col("target")}
        return materialize(feature_stats).withColumns(initial_values)

    def advance(
        self, state: DataFrame, beta: float, residual_norm_sq: float
    ) -> DataFrame:
        """Run one conjugate gradient iteration, updating the direction, weights and residual."""
        direction = col("direction")
        residual = col("residual")
        mean = col("mean")
        direction_df = state.withColumn(
            "direction", residual / col("diagonal") + direction * beta
        )
        state = materialize_to_storage(
            direction_df.join(self._products(direction_df), _FEATURE_KEYS)
        )
        uncentred = col("product") / self._n + direction * self._penalty
        mean_shift, curvature = state.agg(
            F.sum(direction * mean), F.sum(direction * uncentred)
        ).first()
        step_size = residual_norm_sq / (curvature - mean_shift**2)
        updates = {
            "weight": col("weight") + direction * step_size,
            "residual": residual - (uncentred - mean * mean_shift) * step_size,
        }
        return state.withColumns(updates).drop("product")

    def _products(self, state: DataFrame) -> DataFrame:
        """Multiply the Gram matrix by the search direction, returning one row per feature."""
        directions = state.select(*_FEATURE_KEYS, "direction")
        joined_df = self._common.join(
            self._entries, directions, _FEATURE_KEYS, ["video_id"], "inner"
        )
        # Each video has one row per distinct title word, so the window partitions are small.
        dot_product = F.sum(col("x") * col("direction")).over(
            Window.partitionBy("video_id")
        )
        products = joined_df.withColumn("product", col("x") * dot_product)
        return products.groupBy(*_FEATURE_KEYS).agg(F.sum("product").alias("product"))


def fit_title_weights(
    videos: DataFrame,
    stop_words: LookupTable,
    penalty: float = 0.01,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Fit the ridge model and return the ``weight`` of each feature and the unpenalised intercept.

    Minimises the mean squared error plus ``penalty`` times the sum of squared weights. The
    optimality gap is at most the squared residual norm divided by the penalty, so the solver stops
    once that bound is within the relative ``tolerance``.
    """
    spark = videos.sparkSession
    videos = materialize(videos.select("video_id", "title", LABEL))
    y = log(LABEL)
    n, y_mean, y_variance = videos.agg(count("*"), avg(y), var_pop(y)).first()
    if n == 0:
        return create_small_frame(spark, [], _SCHEMA)
    equations = _NormalEquations(
        materialize(build_design_matrix(videos, stop_words)), n, penalty
    )
    weight = col("weight")
    residual = col("residual")
    state = equations.start(y_mean)
    prev_norm_sq = math.inf
    for _ in range(MAX_ITERATIONS):
        norm_sq, gap_bound, loss_reduction, offset = state.agg(
            F.sum(residual * residual / col("diagonal")),
            F.sum(residual * residual) / penalty,
            F.sum(weight * (col("target") + residual)),
            F.sum(weight * col("mean")),
        ).first()
        if gap_bound <= max(
            tolerance * (y_variance - loss_reduction - gap_bound), _EPSILON
        ):
            intercept_df = create_small_frame(
                spark, [(INTERCEPT, "", n, y_mean - offset)], _SCHEMA
            )
            return state.select(*intercept_df.columns).unionByName(intercept_df)
        state = equations.advance(state, norm_sq / prev_norm_sq, norm_sq)
        prev_norm_sq = norm_sq
    raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")
