"""Extract comments from comment pages and report data lost to failed requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS, deduplicate_pages
from reelscope.operators.keyed import top_n_per_group
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import HotKeys, LookupTable, lookup_join

COMMENTS_PER_VIDEO = 100

_COMMENT_TEXT_PATH = "items.snippet.topLevelComment.snippet.textDisplay"
_FAILURE_COLUMNS = ("video_id", "fetch_no", "fetched_at", "error")


def page_failed() -> Column:
    """Return a condition matching pages that have an error or null ``items``."""
    return col("error").isNotNull() | col("items").isNull()


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return the failed requests with their error messages."""
    return pages.filter(page_failed()).select(*_FAILURE_COLUMNS)


def explode_comments(pages: DataFrame) -> DataFrame:
    """Return a row per non-null comment. A failed page yields one row with a null ``comment``."""
    texts = when(page_failed(), array(lit(None).cast("string"))).otherwise(
        col(_COMMENT_TEXT_PATH)
    )
    exploded = pages.select("*", posexplode(texts).alias("item_pos", "comment"))
    filtered = exploded.filter(page_failed() | col("comment").isNotNull())
    return filtered.select(*ARRIVAL_ORDER_COLUMNS, "fetched_at", "video_id", "comment")


def take_until_first_failure(
    comments: DataFrame, limit: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Return up to ``limit`` comments before each video's first failure, with ``comment_no``.

    A failure matters only within the first ``limit`` rows, so the limit is applied first.
    Truncating then needs neither a join nor a scan of all pages of a high-volume video.
    """
    ranked = top_n_per_group(
        comments, ["video_id"], ARRIVAL_ORDER_COLUMNS, limit, "comment_no"
    )
    window = Window.partitionBy("video_id").orderBy(*ARRIVAL_ORDER_COLUMNS)
    with_counts = ranked.withColumn("_texts", count("comment").over(window))
    return with_counts.filter(col("_texts") == col("comment_no")).drop("_texts")


def filter_by_videos(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Keep the comments or pages whose ``video_id`` appears in ``videos``.

    Uses an inner join on distinct IDs because Spark may push a semi-join below the
    per-video limit, where a hot key would cause skew.
    """
    return df.join(videos.select("video_id").distinct(), "video_id")


def get_page_metadata(pages: DataFrame) -> DataFrame:
    """Return each distinct page's ``failed`` flag and item and text counts, without the text."""
    metadata = pages.select(
        *_FAILURE_COLUMNS,
        page_failed().alias("failed"),
        array_size(_COMMENT_TEXT_PATH).alias("item_count"),
        array_size(array_compact(_COMMENT_TEXT_PATH)).alias("text_count"),
    )
    return deduplicate_pages(metadata)


def select_required_pages(
    metadata: DataFrame, limit: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Select the pages containing each video's first ``limit`` comments.

    ``earlier`` is the number of comments on preceding pages. Each candidate page either has a
    comment or is a failure that ends collection, so the first ``limit`` candidates suffice.
    """
    candidates = metadata.filter(col("failed") | (col("text_count") > 0))
    ranked = top_n_per_group(candidates, ["video_id"], ["fetch_no"], limit, "_page_no")
    window = Window.partitionBy("video_id").orderBy("fetch_no")
    offset = (F.sum("text_count").over(window) - col("text_count")).alias("earlier")
    failure_seen = F.max("failed").over(window).alias("cut")
    with_offsets = ranked.select("video_id", "fetch_no", offset, failure_seen)
    return with_offsets.filter(~col("cut") & (col("earlier") < limit)).drop("cut")


def extract_comments(
    pages: DataFrame, required_pages: LookupTable, limit: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Extract the comments from ``required_pages``, with a placeholder sentiment score of 0.

    Pages not chosen by ``select_required_pages`` are dropped before their text is shuffled,
    unless the lookup table is too large to broadcast.
    """
    texts = pages.select(
        "fetch_no", "fetched_at", col(_COMMENT_TEXT_PATH).alias("texts")
    )
    matched_pages = deduplicate_pages(
        required_pages.join(texts, "fetch_no", "inner", "page")
    )
    items = transform(
        "texts", lambda text, pos: struct(pos.alias("at"), text.alias("text"))
    )
    non_null_items = posexplode(F.filter(items, lambda item: item["text"].isNotNull()))
    comments = matched_pages.select("*", non_null_items.alias("before", "item")).select(
        "page.video_id",
        "fetch_no",
        col("item.at").alias("item_pos"),
        "fetched_at",
        col("item.text").alias("comment"),
        (col("page.earlier") + col("before") + 1).cast("int").alias("comment_no"),
        lit(0.0).alias("sentiment_score"),
    )
    return comments.filter(col("comment_no") <= limit)


class CommentPages:
    """A crawl's comment pages, with the required pages selected from metadata alone."""

    def __init__(self, pages: DataFrame, limit: int = COMMENTS_PER_VIDEO):
        self._pages, self._limit = pages, limit
        self._facts = materialize(get_page_metadata(pages))
        self._needed = LookupTable(
            materialize(select_required_pages(self._facts, limit)), "fetch_no"
        )

    def failures(self) -> DataFrame:
        """Return the deduplicated ``failed_pages``."""
        return self._facts.filter("failed").select(*_FAILURE_COLUMNS)

    def places(self) -> DataFrame:
        """Return ``(fetch_no, item_pos)`` rows that bound the positions of all comments."""
        return self._facts.select("fetch_no", col("item_count").alias("item_pos"))

    def comments_of(self, videos: DataFrame) -> DataFrame:
        """Run ``extract_comments`` for the given videos."""
        required_pages = self._needed.subset(
            filter_by_videos(self._needed.entries, videos)
        )
        return extract_comments(self._pages, required_pages, self._limit)


def get_first_comments(
    comments: DataFrame, limit: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Return each video's first ``limit`` stored comments, numbered as ``comment_no``.

    ``comments`` should be a plain table scan.
    """
    hot_keys = HotKeys(comments, ["video_id"])
    return top_n_per_group(
        comments, ["video_id"], ["comment_seq"], limit, "comment_no", hot_keys
    )


def with_outcome(pages: DataFrame) -> DataFrame:
    """Mark distinct pages as ``kept`` before their video's first failure, otherwise ``dropped``."""
    failures = (
        failed_pages(pages).groupBy("video_id").agg(F.min("fetch_no").alias("_failure"))
    )
    outcome = when(col("fetch_no") >= col("_failure"), "dropped").otherwise("kept")
    joined = lookup_join(pages, failures, ["video_id"], ["fetch_no"])
    return joined.select(*pages.columns, outcome.alias("outcome"))


def summarize_failures(pages: DataFrame) -> DataFrame:
    """Report the first error and the kept and dropped counts for each video with a failure.

    Expects the output of ``with_outcome``.
    """
    is_dropped = col("outcome") == "dropped"
    text_count = coalesce(array_size(array_compact(_COMMENT_TEXT_PATH)), lit(0))
    dropped_fetch_no = when(is_dropped, col("fetch_no"))
    summary = pages.groupBy("video_id").agg(
        F.min(dropped_fetch_no).alias("failed_fetch_no"),
        min_by("error", dropped_fetch_no).alias("error"),
        count_if(~is_dropped).alias("kept_pages"),
        count_if(is_dropped).alias("dropped_pages"),
        F.sum(when(is_dropped, 0).otherwise(text_count)).alias("kept_texts"),
        F.sum(when(is_dropped, text_count).otherwise(0)).alias("dropped_texts"),
    )
    return summary.filter(col("dropped_pages") > 0)
