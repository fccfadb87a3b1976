"""Helpers for applying vectorized kernels to DataFrames in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19

Kernel = Callable[..., Sequence]


def text_of(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def iter_slices(
    columns: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of the columns, each with about ``size`` bytes of text.

    Working memory then depends on ``size`` and the longest text rather than Spark's batch size.
    """
    row_bytes = np.full(len(columns[0]), 64, np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // size, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(row_bytes)]):
        yield [column[start:end] for column in columns]


def _batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to slices of ``inputs``.

    The kernel must return one column per field, with one value per row. Only the inputs are
    serialized to Python. Existing columns with the same name as an output are replaced. Each call
    uses a separate Python worker per task, so combine consecutive steps into one kernel.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for chunk in iter_slices(
                columns if isinstance(columns, tuple) else [columns], slice_bytes
            ):
                yield _batch(kernel(*chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that filter pushdown on an output does not run it twice.
    kernel_udf = arrow_udf(compute, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "_result")
    fields = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, kernel_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields column batches matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (_batch(out, arrow_schema) for out in func(batches)),
        spark_schema,
    )


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence[np.ndarray]],
    schema: str,
    groups_per_batch: int = 256,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``func``. Callers must bound the group size.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in one batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        results = []
        for group in _iter_sorted_groups(batches, keys):
            results.append(func(group))
            if len(results) == groups_per_batch:
                yield [np.concatenate(column) for column in zip(*results)]
                results = []
        if results:
            yield [np.concatenate(column) for column in zip(*results)]

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )
