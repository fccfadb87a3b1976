"""Mergeable, bounded-size sketches for recurring queries on the comments table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from reelscope.functions.text import keyword_terms
from reelscope.functions.times import utc_date
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable

# 2^14 registers: about 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# Per-task sketches are merged in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def daily_sketches(comments: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of videos and texts per UTC day."""
    text_hash = when(col("comment").isNotNull(), xxhash64("video_id", "comment"))
    return comments.groupBy(utc_date("fetched_at").alias("fetch_day")).agg(
        count("*").alias("comment_rows"),
        hll_sketch_agg(xxhash64("video_id"), HLL_PRECISION).alias("videos"),
        hll_sketch_agg(text_hash, HLL_PRECISION).alias("texts"),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_sketches`` to estimate distinct videos and texts per day, week and overall."""
    day = col("fetch_day")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select("*", explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("comment_rows").alias("comment_rows"),
            hll_sketch_estimate(hll_union_agg("videos")).alias("distinct_videos"),
            hll_sketch_estimate(hll_union_agg("texts")).alias("distinct_texts"),
        )
        .drop("start")
    )


def estimate_frequent_terms(
    comments: DataFrame, stop_words: LookupTable, one_in: int = 1000
) -> DataFrame:
    """Find terms with a relative frequency of at least 1/``one_in``, with a count ``estimate``.

    Each task builds a frequent-items sketch, so the vocabulary is never shuffled. With 20 counters
    per possible result, the estimation error is under 25% of the count threshold. Filtering at 75%
    of the threshold therefore gives no false negatives and returns no term below 50% of it.
    """
    num_counters = 20 * one_in
    terms_df = comments.select(explode(keyword_terms("comment")).alias("term"))
    partial_top_k = materialize(
        stop_words.join(terms_df, "term", "left_anti")
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group"))
        .agg(
            expr(f"approx_top_k(term, {num_counters}, {num_counters})").alias(
                "leaders"
            ),
            count("*").alias("terms"),
        )
    )
    total = partial_top_k.agg(F.sum("terms")).first()[0] or 0
    return (
        partial_top_k.select(inline("leaders").alias("term", "estimate"))
        .groupBy("term")
        .agg(
            F.sum("estimate").alias("estimate"),
            lit(total).cast("bigint").alias("total_terms"),
        )
        .filter(col("estimate") >= 0.75 * total / one_in)
    )
