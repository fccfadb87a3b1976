"""Hashtag co-occurrence, monthly trends and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    posexplode,
    sort_array,
    trunc,
    when,
)

from reelscope.features.vocabulary import TOP_TAGS, frequency_order, top_tags
from reelscope.functions.text import hashtags, text_array, title_tags
from reelscope.functions.times import utc_date
from reelscope.operators.components import connected_components
from reelscope.operators.keyed import top_n_per_group
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import HotKeys, lookup_join

# Rows that explode into more tag pairs than this are repartitioned first to avoid skew.
_LOCAL_PARTNERS = 64


def compute_co_occurrence(videos: DataFrame) -> DataFrame:
    """Compute the video count, mean views and Jaccard similarity of co-occurring hashtag pairs.

    Titles with the same tag set are aggregated first, and pairs are generated within each set
    instead of by a self-join. Every generated pair therefore contributes to an output row.
    """
    tag_sets = materialize(
        videos.groupBy(sort_array(array_distinct(hashtags("title"))).alias("tags")).agg(
            count("*").alias("videos"),
            F.sum(col("views").cast("double")).alias("views"),
        )
    )
    exploded_df = tag_sets.select("*", posexplode("tags").alias("at", "tag_a"))
    pair_count = array_size("tags") - col("at") - 1
    high_fanout_df = exploded_df.filter(pair_count > _LOCAL_PARTNERS).repartition(
        "tag_a", "tags"
    )
    pairs = materialize(
        exploded_df.filter(pair_count <= _LOCAL_PARTNERS)
        .unionByName(high_fanout_df)
        .withColumn("tag_b", explode(F.slice("tags", col("at") + 2, pair_count)))
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("videos").alias("video_count"),
            (F.sum("views") / F.sum("videos")).alias("mean_views"),
        )
    )
    tag_totals = exploded_df.groupBy("tag_a").agg(F.sum("videos"))
    joined_df = pairs
    for side in ("tag_a", "tag_b"):
        side_totals = tag_totals.toDF(side, f"{side}_videos")
        joined_df = HotKeys(pairs, [side]).join(
            joined_df, side_totals, [side], ["tag_a", "tag_b"]
        )
    union_size = col("tag_a_videos") + col("tag_b_videos") - col("video_count")
    return joined_df.select(
        *pairs.columns, (col("video_count") / union_size).alias("jaccard")
    )


def get_monthly_top_tags(videos: DataFrame, n: int = TOP_TAGS) -> DataFrame:
    """Return the ``n`` most frequent tags per publish month, with their previous month's counts."""
    month = trunc(utc_date("published_at"), "month").alias("publish_month")
    monthly_counts = (
        videos.select(month, explode("tags").alias("tag"))
        .groupBy("publish_month", "tag")
        .agg(count("*").alias("occurrences"))
        .dropna(subset="publish_month")
    )
    # Each tag has at most one row per month, so the number of months bounds the partition size.
    window = Window.partitionBy("tag").orderBy("publish_month")
    is_consecutive = lag("publish_month").over(window) == add_months(
        "publish_month", -1
    )
    previous_count = when(is_consecutive, lag("occurrences").over(window)).otherwise(0)
    lagged_df = monthly_counts.withColumn("previous_occurrences", previous_count)
    top_df = top_n_per_group(
        lagged_df, ["publish_month"], frequency_order("tag"), n, "tag_rank"
    )
    return top_df.select(
        "publish_month", "tag", "tag_rank", "occurrences", "previous_occurrences"
    )


def cluster_tags(videos: DataFrame, skip_top: int = TOP_TAGS) -> DataFrame:
    """Group tags outside the top ``skip_top`` into connected components by title co-occurrence.

    Each tag in a title is linked only to the first in sort order. This gives the same components
    as linking every pair, with a linear number of edges.
    """
    titles = materialize(videos.select("title"))
    common_tags = text_array(top_tags(titles, skip_top))
    rare_tags = titles.select(
        sort_array(array_except(title_tags("title"), common_tags)).alias("tags")
    )
    edges = materialize(
        rare_tags.select(
            explode("tags").alias("a"), get("tags", 0).alias("b")
        ).distinct()
    )
    tag_components = materialize(
        edges.select(col("a").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(col("node").alias("tag"), coalesce("root", "node").alias("root"))
    )
    component_stats = tag_components.groupBy("root").agg(
        F.min("tag").alias("group_tag"), count("*").alias("group_size")
    )
    return lookup_join(
        tag_components, component_stats, ["root"], ["tag"], "inner"
    ).drop("root")
