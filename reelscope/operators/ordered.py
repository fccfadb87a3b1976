"""Row numbers, running totals and previous values without one task per group.

A window sends a whole group, or without keys the whole table, through a single task. Here the
rows are instead range-partitioned by key and sort order into evenly sized partitions, so a large
group spans many tasks. Each partition is processed independently and then adjusted with carry
values aggregated from the preceding partitions. Only a group that crosses a partition boundary
needs that, and each boundary splits at most one group, so there are at most two carry rows per
partition and they can be broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from reelscope.operators.lineage import materialize
from reelscope.operators.small import create_small_frame

Order = Sequence[Column | str]

_SLICE = "_slice"
_POSITION = "_position"
_WHOLE = "_whole"
_CARRY = "_carry"


def _slice(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort. Checkpointing fixes the sampled bounds for every later pass."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _preceding_rows_window(window: WindowSpec, order_col: str) -> WindowSpec:
    return window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)


def _with_carry(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    carry_fn: Callable[[WindowSpec], list[Column]],
) -> DataFrame:
    """Add a struct of ``carry_fn`` over per-partition aggregates to groups that span partitions."""
    group_window = Window.partitionBy(*keys)
    join_key = struct(_SLICE, *keys)
    carry_df = (
        partitioned_df.groupBy(_SLICE, *keys)
        .agg(*agg_exprs)
        .select(
            join_key.alias("_part"),
            struct(*carry_fn(group_window)).alias(_CARRY),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    if num_partitions == 1:
        # A single partition has no boundaries, so small inputs can skip the aggregation pass.
        carry_df = carry_df.limit(0)
    # The window cannot tell that rows are already co-located by partition ID. Hash partitioning
    # on that ID would send several partitions to the same task.
    repartitioned_df = partitioned_df.repartitionById(num_partitions, _SLICE)
    joined_df = repartitioned_df.join(
        broadcast(carry_df), join_key == col("_part"), "left"
    )
    return joined_df.drop("_part", "_slices")


def values_at_ranks(
    df: DataFrame,
    key: str,
    value_col: str,
    count_col: str,
    ranks_fn: Callable[[int], Iterable[int]],
) -> dict[Hashable, tuple[int, dict[int, float]]]:
    """Return each histogram group's size ``n`` and its values at the ranks ``ranks_fn(n)``.

    Intended for a small number of groups. Ranks are zero-based. Per-partition totals identify the
    partitions containing a requested rank, and only those are shuffled for a cumulative sum.
    """
    sorted_df = _slice(df, [key, value_col])
    sizes_by_group = defaultdict(list)
    for partition_id, group, size in sorted(
        sorted_df.groupBy(_SLICE, key).agg(F.sum(count_col)).collect()
    ):
        sizes_by_group[group].append((partition_id, size))
    result, targets = {}, []
    for group, sizes in sizes_by_group.items():
        total, offset = sum(size for _, size in sizes), 0
        result[group] = total, {}
        for partition_id, size in sizes:
            if ranks := [
                rank for rank in ranks_fn(total) if offset <= rank < offset + size
            ]:
                targets.append((partition_id, group, offset, ranks))
            offset += size
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{_SLICE} int, {key} {key_type}, _before long, _ranks array<long>"
    targets_df = broadcast(create_small_frame(df.sparkSession, targets, schema))
    running_count = F.sum(count_col).over(
        Window.partitionBy(_SLICE, key).orderBy(_POSITION)
    )
    cumulative_df = sorted_df.join(targets_df, [_SLICE, key]).withColumn(
        "_so_far", running_count
    )
    end = col("_before") + col("_so_far")
    row_ranks = explode(
        F.filter("_ranks", lambda rank: (rank < end) & (rank >= end - col(count_col)))
    )
    for group, value, rank in cumulative_df.select(key, value_col, row_ranks).collect():
        result[group][1][rank] = value
    return result


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers ordered by ``order_by``, which must have no ties."""
    sorted_df = _slice(df, order_by)
    partition_stats = (
        sorted_df.groupBy(_SLICE).agg(count("*"), F.min(_POSITION)).collect()
    )
    offsets = []
    for partition_id, size, first_position in sorted(partition_stats):
        offsets.append((partition_id, first_position, start))
        start += size
    offsets_df = create_small_frame(
        df.sparkSession, offsets, f"{_SLICE} int, _first long, _start long"
    )
    row_number = col(_POSITION) - col("_first") + col("_start")
    return sorted_df.join(broadcast(offsets_df), _SLICE).select(
        *df.columns, row_number.alias(output_col)
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``.

    Without keys the table is one group. ``order_by`` must have no ties within a group.
    """
    if not keys:
        single_group_df = df.withColumn(_WHOLE, lit(0))
        return running_totals(single_group_df, [_WHOLE], order_by, columns).drop(_WHOLE)

    def build_sums(group_window: WindowSpec, order_col: str) -> dict[str, Column]:
        windows = {
            "before": _preceding_rows_window(group_window, order_col),
            "total": group_window,
        }
        return {
            f"{name}_{suffix}": F.sum(name).over(window)
            for name in columns
            for suffix, window in windows.items()
        }

    with_carry_df = _with_carry(
        _slice(df, [*keys, *order_by]),
        keys,
        [F.sum(name).alias(name) for name in columns],
        lambda window: [
            expr.alias(name) for name, expr in build_sums(window, _SLICE).items()
        ],
    )
    local_sums = build_sums(Window.partitionBy(_SLICE, *keys), _POSITION)
    carry, zero = col(_CARRY), lit(0)
    new_cols = {}
    for name in columns:
        before, total = f"{name}_before", f"{name}_total"
        new_cols[before] = coalesce(carry[before], zero) + coalesce(
            local_sums[before], zero
        )
        new_cols[total] = coalesce(carry[total], local_sums[total])
    return with_carry_df.withColumns(new_cols).select(*df.columns, *new_cols)


def number_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add one-based row numbers per group, ordered by ``order_by``, for groups of any size."""
    totals_df = running_totals(df.withColumn("_one", lit(1)), keys, order_by, ["_one"])
    return totals_df.select(*df.columns, (col("_one_before") + 1).alias(output_col))


def previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str, output_col: str
) -> DataFrame:
    """Add the last non-null value of ``column`` among the group's preceding rows."""
    last_in_partition = max_by(column, when(col(column).isNotNull(), col(_POSITION)))
    last_non_null = last(column, ignorenulls=True)
    with_carry_df = _with_carry(
        _slice(df, [*keys, *order_by]),
        keys,
        [last_in_partition.alias(column)],
        lambda window: [
            last_non_null.over(_preceding_rows_window(window, _SLICE)).alias(column)
        ],
    )
    local_prev = last_non_null.over(
        _preceding_rows_window(Window.partitionBy(_SLICE, *keys), _POSITION)
    )
    return with_carry_df.select(
        *df.columns, coalesce(local_prev, col(_CARRY)[column]).alias(output_col)
    )
