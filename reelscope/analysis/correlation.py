"""Pearson and Spearman correlations. Undefined correlations return null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_samp,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from reelscope.functions.aggregates import clip, pearson
from reelscope.operators.histogram import centred_rank, histogram, unpivot_numeric
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import lookup_join
from reelscope.operators.small import rank_small_frame, create_small_frame


def _fill_missing_features(
    correlations: DataFrame, features: Sequence[str]
) -> DataFrame:
    features_df = create_small_frame(
        correlations.sparkSession, zip(features), "feature string"
    )
    renamed_df = correlations.withColumnRenamed("variable", "feature")
    return features_df.join(renamed_df, "feature", "left").fillna(0, ["n"])


def correlate(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's ``pearson_r`` with the target over its ``n`` non-null pairs."""
    pairs = unpivot_numeric(df, features, keep=[target]).dropna()
    correlations = pairs.groupBy("variable").agg(
        count("*").alias("n"), pearson("value", target).alias("pearson_r")
    )
    return _fill_missing_features(correlations, features)


def rank_by_strength(correlations: DataFrame) -> DataFrame:
    """Add ``strength_rank`` by absolute correlation, rounded to ignore floating-point noise."""
    strength = coalesce(F.round(F.abs("pearson_r"), 12), lit(-1.0))
    return rank_small_frame(correlations, [-strength, col("feature")], "strength_rank")


def compute_pairwise_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the sample covariance and correlation of each pair of variables in one pass."""
    pairs = list(combinations(sorted(variables), 2))
    values = array(*[array(*pair).cast("array<double>") for pair in pairs])
    x, y = col("values")[0], col("values")[1]
    pair_stats = (
        df.select(posexplode(values).alias("pair", "values"))
        .groupBy("pair")
        .agg(covar_samp(x, y).alias("covariance"), pearson(x, y).alias("pearson_r"))
    )
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    schema = "pair int, variable_a string, variable_b string"
    pairs_df = create_small_frame(df.sparkSession, indexed_pairs, schema)
    return pairs_df.join(pair_stats, "pair", "left").drop("pair")


def compute_spearman_correlations(
    df: DataFrame, id_col: str, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's exact ``spearman_r`` with the target, using average ranks for ties.

    Only the target's ranks are joined back to the rows. Rows with the same feature value share a
    rank, so their target ranks are pre-aggregated in the histogram and multiplied by that rank.
    """
    input_df = materialize(df.select(id_col, target, *features))
    ranks = histogram(input_df, [], target).select(
        target, centred_rank().alias("target_rank")
    )
    ranked_df = lookup_join(input_df, ranks, [target], [id_col], "inner")
    feature_histogram = histogram(
        unpivot_numeric(ranked_df, features, keep=["target_rank"]),
        ["variable"],
        "value",
        F.sum("target_rank").alias("target_sum"),
        F.sum(F.pow("target_rank", 2)).alias("target_squares"),
    )
    rank = centred_rank()
    denominator = sqrt(F.sum(rank * rank * col("rows")) * F.sum("target_squares"))
    rho = try_divide(F.sum(rank * col("target_sum")), denominator)
    correlations = feature_histogram.groupBy("variable").agg(
        F.sum("rows").alias("n"),
        when(denominator > 0, clip(rho, -1.0, 1.0)).alias("spearman_r"),
    )
    return _fill_missing_features(correlations, features)
