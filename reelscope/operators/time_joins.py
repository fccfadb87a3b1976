"""As-of and interval joins that avoid a per-key Cartesian product.

Both sides are unioned into one timeline per key, and each left row gets its match from a running
aggregate. This costs a sort, whereas an inequality join would be quadratic on a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from reelscope.functions.times import MICROS_PER_SECOND, period_number
from reelscope.operators.ordered import previous_value
from reelscope.operators.skew import lookup_join


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    left_id: Sequence[str],
    right_id: str,
) -> DataFrame:
    """Add ``match``: the earliest right row with the same key at or after the left row's time.

    Ties are broken by the lowest ``right_id``. ``match`` is a struct of the right row's non-key
    columns, or null if there is no such row.
    """
    candidate = struct(*right.drop(key).columns).alias("_offer")
    candidates_df = right.select(
        key, time_col, col(right_id).alias("_offer_id"), candidate
    )
    timeline_df = left.unionByName(candidates_df, allowMissingColumns=True)
    # In descending time order, a left row's match is the closest preceding right row.
    descending_order = [desc(time_col), desc_nulls_last("_offer_id"), *left_id]
    matched_df = previous_value(timeline_df, [key], descending_order, "_offer", "match")
    return matched_df.filter(col("_offer").isNull()).select(*left.columns, "match")


def interval_join_min(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    seconds: int,
    left_id: Sequence[str],
) -> DataFrame:
    """Add ``match``: the minimum right row with the same key, 0 to ``seconds`` after the left row.

    Right rows are compared by their columns other than key and time, in order, and ``match`` is
    a struct of these, or null. Time is split into buckets of ``seconds``, so a left row's interval
    is the rest of its own bucket plus the next bucket up to the same offset, each covered by a
    running minimum. A window partition holds only the distinct timestamps of one key in two
    buckets.
    """
    bucket = period_number(time_col, seconds)
    offset = pmod(unix_micros(time_col), lit(seconds * MICROS_PER_SECOND))
    min_candidate = F.min(struct(*right.drop(key, time_col).columns))
    candidates_df = (
        right.groupBy(key, time_col)
        .agg(min_candidate.alias("_offer"))
        .withColumn("_ahead", explode(lit([0, 1])))
        .withColumn("_cell", bucket - col("_ahead"))
    )
    left_keys_df = left.select(key, time_col).distinct().withColumn("_cell", bucket)

    def running_min(buckets_ahead: int, sort_order: Column) -> Column:
        window = Window.partitionBy(key, "_cell").orderBy(sort_order)
        return F.min(when(col("_ahead") == buckets_ahead, col("_offer"))).over(window)

    matches_df = (
        left_keys_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn(
            "match", least(running_min(0, offset.desc()), running_min(1, offset.asc()))
        )
        .filter(col("_ahead").isNull())
        .select(key, time_col, "match")
    )
    return lookup_join(left, matches_df, [key, time_col], left_id).select(
        *left.columns, "match"
    )
