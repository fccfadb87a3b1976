"""Explicit schemas for all inputs, so reads avoid an extra pass for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def _page_schema(item_schema: StructType, **request_fields: DataType) -> StructType:
    return _struct(
        fetch_no=_LONG,
        fetched_at=_INSTANT,
        **request_fields,
        items=ArrayType(item_schema),
    )


SEARCH_PAGE = _page_schema(
    _struct(
        id=_struct(videoId=_TEXT),
        snippet=_struct(title=_TEXT, channelTitle=_TEXT, publishedAt=_TEXT),
    ),
    query=_TEXT,
)
STATS_RESPONSE = _page_schema(
    _struct(statistics=_struct(viewCount=_TEXT, likeCount=_TEXT, commentCount=_TEXT)),
    video_id=_TEXT,
)
COMMENT_PAGE = _page_schema(
    _struct(
        snippet=_struct(topLevelComment=_struct(snippet=_struct(textDisplay=_TEXT)))
    ),
    video_id=_TEXT,
    error=_TEXT,
)

VIDEO = _struct(
    video_seq=_LONG,
    video_id=_TEXT,
    title=_TEXT,
    channel=_TEXT,
    publish_time=_TEXT,
    views=_LONG,
    likes=_LONG,
    comments_count=_LONG,
)
ENRICHED_VIDEO = StructType([*VIDEO, *_struct(avg_sentiment=_DOUBLE, comments=_TEXT)])
CLEAN_VIDEO = StructType(
    [field for field in ENRICHED_VIDEO if field.name != "video_seq"]
)
COMMENT = _struct(
    comment_seq=_LONG,
    video_id=_TEXT,
    comment=_TEXT,
    sentiment_score=_DOUBLE,
    fetched_at=_INSTANT,
)

VIDEO_TEXTS = ("title", "channel", "publish_time")
COUNTERS = ("views", "likes", "comments_count")

TABLES = {
    "search_pages": SEARCH_PAGE,
    "stats_responses": STATS_RESPONSE,
    "comment_pages": COMMENT_PAGE,
    "landed_lines": _struct(line_no=_LONG, endpoint=_TEXT, body=_TEXT),
    "videos_raw": VIDEO,
    "comments_raw": COMMENT,
    "video_archive": ENRICHED_VIDEO,
    "sentiment_lexicon": _struct(token=_TEXT, valence=_DOUBLE),
    "sentiment_modifiers": _struct(token=_TEXT, kind=_TEXT, weight=_DOUBLE),
    "stop_words": _struct(word=_TEXT),
}

# Maps each API endpoint to the table that stores its responses.
ENDPOINT_TABLES = {
    "search": "search_pages",
    "statistics": "stats_responses",
    "comments": "comment_pages",
}
PAGE_TABLES = tuple(ENDPOINT_TABLES.values())


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` listing any expected columns that are missing or mistyped."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{source}: {'; '.join(mismatches)}")
