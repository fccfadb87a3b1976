"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reelscope.catalog import all_queries
from reelscope.cleaning.videos import read_clean_videos
from reelscope.collection.comments import CommentPages
from reelscope.collection.hits import get_video_hits
from reelscope.features.derived import read_stop_words
from reelscope.models.topics import fit_title_topics
from reelscope.operators.ordered import running_totals
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.scoring import with_scores
from reelscope.sources.tables import read_table


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture checkpointed DataFrames, since their lineage is truncated from the final plan."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def find_plan_nodes(plan_text, node_pattern):
    return re.findall(
        rf"^\(\d+\) {node_pattern}\b.*?\n\n", plan_text, re.MULTILINE | re.DOTALL
    )


def test_cleaning_deduplicates_and_prunes_columns_before_single_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(read_clean_videos(spark, sample_dir).select("views"))
    (exchange,) = find_plan_nodes(plan_text, "Exchange")
    assert "comments#" not in exchange and "title#" not in exchange
    assert "Partial" in find_plan_nodes(plan_text, "WindowGroupLimit")[0]


@pytest.mark.parametrize("full_rules", [False, True])
def test_scoring_scans_and_tokenises_once_without_shuffle(
    spark, sample_dir, plan, full_rules
):
    comments = read_table(spark, sample_dir, "comments_raw")
    plan_text = plan(
        with_scores(comments, read_dictionary(spark, sample_dir), full_rules)
    )
    assert len(find_plan_nodes(plan_text, "Scan")) == 1 and not find_plan_nodes(
        plan_text, r"\w*Exchange"
    )
    assert plan_text.count("regexp_extract_all(") == 1


def test_collection_filters_pages_before_shuffling_comment_text(
    spark, sample_dir, plan, steps
):
    pages = CommentPages(read_table(spark, sample_dir, "comment_pages"))
    assert not any(
        "items#" in node
        for step in steps
        for node in find_plan_nodes(plan(step), "Exchange")
    )
    plan_text = plan(pages.comments_of(read_table(spark, sample_dir, "videos_raw")))
    (exchange,) = [
        node
        for node in find_plan_nodes(plan_text, "Exchange")
        if "hashpartitioning(fetch_no" in node
    ]
    assert plan_text.index(
        find_plan_nodes(plan_text, "BroadcastHashJoin")[-1]
    ) < plan_text.index(exchange)


def test_running_totals_keep_each_range_in_a_separate_partition(spark, plan):
    totals = running_totals(spark.range(1000), [], ["id"], ["id"])
    assert totals.select(spark_partition_id()).distinct().count() == 4
    assert (
        len(
            [
                node
                for node in find_plan_nodes(plan(totals), "Exchange")
                if "_position#" in node
            ]
        )
        == 1
    )


def test_search_scan_uses_predicate_pushdown_and_schema_pruning(
    spark, sample_dir, plan
):
    hits = get_video_hits(read_table(spark, sample_dir, "search_pages"), "shorts")
    (scan,) = find_plan_nodes(plan(hits.select("video_id")), "Scan")
    assert "EqualTo(query,shorts)" in scan
    assert "snippet" not in scan


def test_comments_are_limited_before_any_shuffle(spark, sample_dir, plan):
    plan_text = plan(all_queries()["first_comments_per_video"](spark, sample_dir))
    first_node = find_plan_nodes(plan_text, "(?:WindowGroupLimit|Exchange)")[0]
    assert "WindowGroupLimit" in first_node and "100, Partial" in first_node


def test_topics_are_inferred_once_and_in_batches(spark, tiny_dir, plan):
    topics = fit_title_topics(
        read_clean_videos(spark, tiny_dir), read_stop_words(spark, tiny_dir)
    )
    (inference,) = find_plan_nodes(plan(topics.videos), "ArrowEvalPython")
    assert inference.count("shares(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "hit_counters_as_of",
        "join_comment_texts",
        "encode_channels",
        "feature_drift",
        "tag_pairs",
        "rank_correlate_with_views",
        "views_against_channel_history",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, tiny_dir, plan, steps, name
):
    plan_text = "".join(map(plan, [all_queries()[name](spark, tiny_dir), *steps]))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan_text
    )
