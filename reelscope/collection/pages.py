"""Shared helpers for deduplicating landed pages and ordering them by request number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelscope.operators.ordered import number_rows

# Identifies an item by page and position, and sorts items in request order.
ARRIVAL_ORDER_COLUMNS = ("fetch_no", "item_pos")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages that landed more than once. Rows with the same ``fetch_no`` are copies."""
    return pages.dropDuplicates(["fetch_no"])


def with_arrival_number(items: DataFrame, name: str, bounds: DataFrame) -> DataFrame:
    """Add a unique sequence number that increases in arrival order and may have gaps.

    ``bounds`` is any DataFrame whose ``(fetch_no, item_pos)`` range covers that of ``items``.
    The two values are packed into one number to avoid a sort, unless the result could overflow.
    """
    min_fetch, max_fetch, max_pos = bounds.agg(
        F.min("fetch_no"), *map(F.max, ARRIVAL_ORDER_COLUMNS)
    ).first()
    stride = max(max_pos or 0, 0) + 1
    if min_fetch is None or (max_fetch - min_fetch + 1) * stride >= 2**62:
        return number_rows(items, ARRIVAL_ORDER_COLUMNS, name)
    return items.withColumn(
        name, (col("fetch_no") - min_fetch) * stride + col("item_pos") + 1
    )
