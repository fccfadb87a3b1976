"""Validate raw response lines to determine which to load and which to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    when,
)

from reelscope.sources import schemas

LOADABLE_STATUSES = ("ok", "failed")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# String fields accept any JSON value, so this schema detects fields regardless of their type.
_SENTINEL_SCHEMA = (
    "list array<struct<query string, video_id string, error string, items string, seal string>>, "
    "corrupt string"
)
_TYPED_SCHEMA = "fetch_no bigint, items array<string>"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, if loadable, its ``fetch_no``, ``subject``, ``item_count``.

    A line is ``blank`` if null or only whitespace; ``malformed`` if it is not exactly one JSON
    object; ``invalid`` if it lacks an integer ``fetch_no`` or has non-array ``items``; ``failed``
    if it reports an error; and otherwise ``ok``.
    """
    body = col("body")
    # Spark's parser ignores trailing content after a complete value. To detect it, wrap the body
    # in an array ending in a checksum sentinel, reached only if nothing follows the object.
    checksum = md5(body)
    wrapped = concat(lit('{"list":['), body, lit(',{"seal":"'), checksum, lit('"}]}'))
    parsed = lines.withColumns(
        {
            "_sealed": from_json(wrapped, _SENTINEL_SCHEMA, _STRICT_JSON),
            "_typed": from_json(body, _TYPED_SCHEMA, _STRICT_JSON),
        }
    )
    envelope = get("_sealed.list", 0)
    typed = col("_typed")
    has_sentinel = get("_sealed.list", 1)["seal"].eqNullSafe(checksum)
    is_well_formed = (
        envelope.isNotNull() & has_sentinel & col("_sealed.corrupt").isNull()
    )
    has_invalid_items = envelope["items"].isNotNull() & typed["items"].isNull()
    status = (
        when(body.isNull() | body.rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(~is_well_formed, "malformed")
        .when(typed["fetch_no"].isNull() | has_invalid_items, "invalid")
        .when(envelope["error"].isNotNull(), "failed")
        .otherwise("ok")
    )
    is_search = col("endpoint") == "search"
    metadata_columns = {
        "fetch_no": typed["fetch_no"],
        "subject": when(is_search, envelope["query"]).otherwise(envelope["video_id"]),
        "item_count": coalesce(array_size(typed["items"]), lit(0)),
    }
    is_loadable = col("status").isin(*LOADABLE_STATUSES)
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        *[
            when(is_loadable, value).alias(name)
            for name, value in metadata_columns.items()
        ],
    )


def parse_pages(lines: DataFrame, table: str) -> DataFrame:
    """Parse one endpoint's loadable lines using the schema of its page table."""
    return lines.select(from_json("body", schemas.TABLES[table]).alias("page")).select(
        "page.*"
    )
