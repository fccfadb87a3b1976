"""Top-N selection, deduplication and updates by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when

from reelscope.operators.ordered import Order, number_within
from reelscope.operators.skew import HotKeys

# Maximum number of salt buckets that a key's per-task top rows go to before the final ranking.
MAX_SALT_BUCKETS = 1024


def _limit_by_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def top_n_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return a superset of each group's top rows, bounded in size regardless of task count."""
    num_buckets = min(
        MAX_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_df = df.withColumn("_relay", spark_partition_id() % num_buckets)
    return _limit_by_row_number(
        salted_df, [*keys, "_relay"], order_by, limit, "_place"
    ).drop("_relay", "_place")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep each group's top ``limit`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies a small limit in every task before the shuffle. A hot key would still send that
    many rows from every task to one partition, so ``top_n_candidates`` prunes them first. If
    ``hot_keys`` is given, all other keys skip that step and are shuffled once. Limits above Spark's
    window group limit threshold fall back to distributed row numbering.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = number_within(df, keys, order_by, rank_col)
        return ranked_df.filter(col(rank_col) <= limit).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    if hot_keys is None:
        return _limit_by_row_number(
            top_n_candidates(df, keys, order_by, limit), keys, order_by, limit, rank_col
        )
    candidates_df, hot_df = hot_keys.split(df, keys)
    if hot_df is not None:
        candidates_df = candidates_df.union(
            top_n_candidates(hot_df, keys, order_by, limit)
        )
    return _limit_by_row_number(candidates_df, keys, order_by, limit, rank_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key. Duplicates and unused columns are pruned before the shuffle."""
    return _limit_by_row_number(df, keys, order_by, 1, "_place").drop("_place")


def update_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply the columns of ``updates`` to the target rows that match on the unique ``key``.

    No rows are inserted. Nulls in ``updates`` overwrite existing values. Columns missing from the
    target are added, and are null for unmatched rows.
    """
    update_columns = [name for name in updates.columns if name != key]
    joined_df = target.join(
        updates.select(key, struct(*update_columns).alias("_new")), key, "left"
    )
    update_struct = col("_new")
    assignments = {
        name: (
            when(update_struct.isNull(), col(name)).otherwise(update_struct[name])
            if name in target.columns
            else update_struct[name]
        )
        for name in update_columns
    }
    return joined_df.withColumns(assignments).select(
        *dict.fromkeys([*target.columns, *update_columns])
    )


def update_first_match(
    target: DataFrame, updates: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Like ``update_by_key``, but update only the row with the lowest ``row_id`` for each key.

    The target is joined on its unique ``row_id``, so a heavily duplicated key causes no skew.
    """
    first_row_ids = target.groupBy(key).agg(F.min(row_id).alias(row_id))
    return update_by_key(target, first_row_ids.join(updates, key).drop(key), row_id)
