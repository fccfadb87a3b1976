"""Helpers for small, fixed-size DataFrames, such as those with one row per model term."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not need a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rank_small_frame(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add one-based row numbers to a fixed-size report, in ascending order of ``order_by``."""
    sort_cols = [expr.alias(f"by_{i}") for i, expr in enumerate(order_by)]
    sorted_rows = sort_array(
        collect_list(F.struct(*sort_cols, F.struct("*").alias("row")))
    )
    ranked_df = df.agg(sorted_rows.alias("rows")).select(
        posexplode("rows.row").alias("at", "row")
    )
    return ranked_df.select("row.*", (col("at") + 1).alias(output_col))
