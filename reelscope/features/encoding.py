"""Label encoding and min-max scaling, with separate fit and transform steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    lit,
    nullif,
    sort_array,
)

from reelscope.functions.text import text_array
from reelscope.operators.lineage import materialize
from reelscope.operators.ordered import number_rows
from reelscope.operators.skew import lookup_join

Range = tuple[float | None, float | None]


def fit_labels_and_ranges(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> tuple[dict[str, list[str]], dict[str, Range]]:
    """Compute the results of ``fit_labels`` and ``fit_ranges`` in a single pass."""
    label_aggs = [sort_array(collect_set(name)) for name in categorical]
    range_aggs = [
        array(F.min(name), F.max(name)).cast("array<double>") for name in numeric
    ]
    row = df.agg(*label_aggs, *range_aggs).first()
    return dict(zip(categorical, row)), dict(
        zip(numeric, map(tuple, row[len(categorical) :]))
    )


def fit_labels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the distinct labels of low-cardinality columns, in code-point order."""
    return fit_labels_and_ranges(df, columns, [])[0]


def encode_labels(df: DataFrame, labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``<column>_enc``, the zero-based index into the fitted labels, or null if unseen."""

    def encode_column(name: str) -> Column:
        position = array_position(text_array(labels[name]), col(name))
        return (nullif(position, lit(0)) - 1).cast("int")

    return df.withColumns({f"{name}_enc": encode_column(name) for name in labels})


def label_encode(df: DataFrame, column: str) -> DataFrame:
    """Fit and apply label encoding to one low-cardinality column."""
    materialized = materialize(df)
    return encode_labels(materialized, fit_labels(materialized, [column]))


def dictionary_encode(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Add ``<column>_enc`` and ``<column>_rows`` for a column of any cardinality.

    The dictionary remains a distributed table. Nulls are not encoded.
    """
    materialized = materialize(df)
    counts = (
        materialized.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias(f"{column}_rows"))
    )
    codes = number_rows(counts, [column], f"{column}_enc", start=0)
    return lookup_join(materialized, codes, [column], [row_id])


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Return each column's minimum and maximum. Both are ``None`` for empty input."""
    return fit_labels_and_ranges(df, [], columns)[1]


def scale(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Min-max scale each fitted range to [0, 1], without clipping. A constant column becomes 0."""

    def scale_column(
        name: str, min_value: float | None, max_value: float | None
    ) -> Column:
        if min_value is None:
            return lit(None).cast("double")
        return (col(name) - min_value) / (max_value - min_value or 1.0)

    return df.withColumns(
        {name: scale_column(name, *bounds) for name, bounds in ranges.items()}
    )
