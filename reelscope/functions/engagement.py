"""View, like and comment counters, and the rates and segments derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Engagement segment labels ("short", "medium" and "long duration") and the like-rate bounds of
# the medium segment. The labels' code-point order determines the model's label encoding.
SEGMENT_SHORT = "短时长"
SEGMENT_MEDIUM = "中时长"
SEGMENT_LONG = "长时长"
MEDIUM_LIKE_RATES = (0.01, 0.05)


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def parse_counter(text: Column) -> Column:
    """Parse like ``parse_count``, but default a missing counter (e.g. hidden likes) to 0."""
    return parse_count(coalesce(text, lit("0")))


def rate_per_view(count: Column | str, views: Column | str) -> Column:
    """Return likes or comments per view, or null if ``views`` is zero or null."""
    return try_divide(count, views)


def duration_segment(like_rate: Column) -> Column:
    """Bucket the like rate into an engagement segment.

    Search results do not include duration, so the like rate is used as a proxy.
    """
    low, high = MEDIUM_LIKE_RATES
    return (
        when(like_rate < low, SEGMENT_SHORT)
        .when(like_rate <= high, SEGMENT_MEDIUM)
        .otherwise(SEGMENT_LONG)
    )
