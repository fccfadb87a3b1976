"""Test the streaming jobs with late data, duplicates and crashes. All pages are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelscope.cli import main
from reelscope.operators import skew
from reelscope.operators.small import create_small_frame
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.queries import score_comments_full_rules
from reelscope.sources import schemas
from reelscope.sources.landing import land, land_tables
from reelscope.sources.store import StoredTable
from reelscope.streaming import comments, crawl, sentiment
from reelscope.streaming.job import replay
from tests.awkward import START, hit, statistics, thread
from tests.compare import rows


def at(minutes):
    return START + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that lands rows and runs a job, optionally crashing after each commit."""
    original_append = StoredTable.append

    def append_then_crash(table, df, label):
        if not table.has(label):
            original_append(table, df, label)
            raise RuntimeError("simulated crash")

    def land_and_run(job, simulate_crash=False, **tables):
        for name, records in tables.items():
            land(
                create_small_frame(spark, records, schemas.TABLES[name]),
                f"{tmp_path}/landing",
                name,
            )
        monkeypatch.setattr(
            StoredTable,
            "append",
            append_then_crash if simulate_crash else original_append,
        )
        for attempt in range(5):
            try:
                job.catch_up(f"{tmp_path}/landing")
            except StreamingQueryException as exc:
                assert "simulated crash" in str(exc)
            else:
                assert (attempt > 0) == simulate_crash
                return job.result()
        pytest.fail("the job made no progress")

    return land_and_run


def test_late_pages_evict_comments_and_late_failures_invalidate_them(
    spark, tmp_path, deliver
):
    def make_page(fetch_no, *texts, error=None):
        return fetch_no, at(0), "v", error, list(map(thread, texts))

    def ingest(*pages, simulate_crash=False):
        result = deliver(job, simulate_crash, comment_pages=pages)
        return [text for _, text in rows(result, "comment_no", "comment")]

    job = comments.CollectComments(spark, str(tmp_path), limit=3)
    assert ingest(make_page(5, "e", None, "f")) == ["e", "f"]
    assert ingest(
        make_page(1, "a", "b"), make_page(5, "e", None, "f"), simulate_crash=True
    ) == ["a", "b", "e"]
    assert ingest(make_page(3, "c", error="403"), simulate_crash=True) == ["a", "b"]
    assert ingest(make_page(4, "d"), make_page(3, "c", error="403")) == ["a", "b"]
    assert rows(job.failures.read(), "fetch_no", "error") == [(3, "403")]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_late_page_merges_two_sessions(
    spark, tmp_path, deliver, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    job = comments.FetchSessions(spark, str(tmp_path))
    pages = [
        (1, at(0), "v", None, [thread("a")]),
        (2, at(10), "v", "403", [thread("b")]),
    ]
    assert deliver(job, comment_pages=pages).count() == 2
    late_page = (3, at(5), "v", None, [None, thread(None)])
    (session,) = deliver(
        job, simulate_crash=True, comment_pages=[late_page, *pages]
    ).collect()
    assert session.last_at - session.first_at == timedelta(minutes=10)
    assert (session.page_count, session.failed_pages, session.thread_count) == (3, 1, 3)


def test_first_seen_record_has_lowest_request_number(spark, tmp_path, deliver):
    job = crawl.FirstSeenVideos(spark, str(tmp_path))
    later = (9, at(0), "food", [hit("v", "edited"), hit("v")])
    deliver(job, search_pages=[later])
    earlier = (2, at(1), "shorts", [hit(None), hit("v", None)])
    result = deliver(job, simulate_crash=True, search_pages=[later, earlier, earlier])
    assert rows(result) == [("v", 2, 1, "shorts", None, None, None, 3)]


def test_stale_response_does_not_overwrite_latest_counters(spark, tmp_path, deliver):
    job = crawl.LatestCounters(spark, str(tmp_path))
    malformed = (7, at(2), "v", [statistics("1.2K")])
    deliver(job, stats_responses=[(5, at(0), "v", [statistics("50")]), malformed])
    late_responses = [
        (3, at(1), "v", [statistics("90")]),
        malformed,
        (8, at(3), "v", []),
    ]
    assert rows(
        deliver(job, simulate_crash=True, stats_responses=late_responses),
        "fetch_no",
        "views",
    ) == [(5, 50)]
    assert rows(job.quarantine.read(), "fetch_no", "status") == [
        (7, "bad_count"),
        (8, "empty"),
    ]


def test_stream_join_handles_either_side_arriving_first(spark, tmp_path, deliver):
    def get_matches(result):
        return rows(result, "video_id", "stats_fetch_no")

    job = crawl.HitsWithCounters(spark, str(tmp_path))
    assert (
        get_matches(deliver(job, stats_responses=[(8, at(3), "a", [statistics("1")])]))
        == []
    )
    page = (1, at(1), "shorts", [hit("a"), hit("b")])
    assert get_matches(deliver(job, search_pages=[page])) == [("a", 8), ("b", None)]
    late_responses = [
        (6, at(11), "a", [statistics("2")]),
        (7, at(11.01), "b", [statistics("3")]),
    ]
    assert get_matches(
        deliver(job, simulate_crash=True, stats_responses=late_responses)
    ) == [("a", 6), ("b", None)]


def test_tag_outside_top_n_retains_its_count(spark, tmp_path, deliver):
    job = crawl.TrendingTags(spark, str(tmp_path), count=1)
    first_page = (1, at(0), "any", [hit("1", "#a #a #b"), hit("2", "#a")])
    assert (
        rows(deliver(job, search_pages=[first_page]), "tag", "video_count")
        == [("a", 2)] * 4
    )
    second_page = (2, at(0), "any", [hit("3", "#b"), hit("4", "#b")])
    result = deliver(job, simulate_crash=True, search_pages=[first_page, second_page])
    assert rows(result, "tag", "video_count") == [("b", 3)] * 4


def test_each_comment_is_stored_and_counted_exactly_once(
    spark, tmp_path, awkward_dir, deliver
):
    job = sentiment.VideoSentiment(
        spark, str(tmp_path), read_dictionary(spark, awkward_dir)
    )
    deliver(job, comments_raw=[(1, "v", "good", 0.0, at(9))])
    new_comments = [(comment_seq, "v", None, 0.0, at(0)) for comment_seq in (2, 3, 4)]
    result = deliver(job, simulate_crash=True, comments_raw=new_comments)
    assert rows(result, "comment_count", "avg_sentiment") == [(4, 0.1147)]
    assert rows(job.comments.read(), "sentiment_score") == [(0.0,)] * 3 + [(0.4588,)]


def test_late_comment_updates_hourly_aggregate(spark, tmp_path, awkward_dir, deliver):
    videos = create_small_frame(
        spark, [(1, "v", "Big")], "video_seq int, video_id string, channel string"
    )
    dictionary = read_dictionary(spark, awkward_dir)
    job = sentiment.HourlySentiment(spark, str(tmp_path), dictionary, videos)
    deliver(
        job,
        comments_raw=[(1, "unknown", "bad", 0.0, at(0)), (2, "v", "", 0.0, at(5000))],
    )
    result = deliver(
        job, simulate_crash=True, comments_raw=[(3, "other", "good", 0.0, at(29))]
    )
    counts = rows(result, "channel", "comment_count", "negative_count")
    assert counts == [(None, 2, 1), ("Big", 1, 0)]


def test_running_job_processes_new_files_incrementally(spark, tmp_path):
    job = crawl.FirstSeenVideos(spark, str(tmp_path))
    query = job.start(f"{tmp_path}/landing", batch_files=1)
    try:
        for request_no in range(1, 4):
            page = create_small_frame(
                spark, [(request_no, at(0), "any", [hit("v")])], schemas.SEARCH_PAGE
            )
            land(page, f"{tmp_path}/landing", "search_pages")
            query.processAllAvailable()
            assert rows(job.result(), "hit_count") == [(request_no,)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "table"),
    [(crawl.FirstSeenVideos, "videos"), (crawl.LatestCounters, "counters")],
)
def test_replay_stores_one_row_per_video(
    spark, tiny_dir, tmp_path, written, job, table
):
    result = replay(job(spark, str(tmp_path)), tiny_dir, deliveries=2)
    assert rows(written(table)) == rows(result)


def test_cli_exports_and_compacts_streaming_table(spark, tmp_path, deliver, written):
    job = crawl.LatestCounters(spark, str(tmp_path))
    for fetch_no in (1, 2):
        deliver(job, stats_responses=[(fetch_no, at(0), "v", [statistics("1")])])
    with pytest.raises(SystemExit, match="settle"):
        main(f"folders --input {tmp_path}/counters".split())
    main(f"export latest-counters --store {tmp_path} --output {tmp_path}/plain".split())
    main(f"settle latest-counters --store {tmp_path}".split())
    assert (
        rows(written("plain"), "fetch_no")
        == rows(written("counters"), "fetch_no")
        == [(2,)]
    )


def test_stream_and_resume_commands_support_full_rules(
    spark, tiny_dir, tmp_path, written
):
    options = f"--data {tiny_dir} --full-rules"
    landing_dir = land_tables(spark, tiny_dir, ["comments_raw"])
    for job in ("video-sentiment", "hourly-sentiment"):
        main(
            f"stream {job} --landing {landing_dir} --store {tmp_path}/{job} {options}".split()
        )
    main(f"resume --output {tmp_path} {options}".split())
    expected = rows(
        score_comments_full_rules(spark, tiny_dir), "comment_seq", "sentiment_score"
    )
    for name in ("video-sentiment/comments", "scored"):
        assert rows(written(name), "comment_seq", "sentiment_score") == expected
    (total_score_units,) = (
        written("hourly-sentiment/hours").agg(F.sum("score_units")).first()
    )
    assert total_score_units == round(10_000 * sum(score for _, score in expected))


def count_scanned_rows(df):
    """Return the number of rows read by the DataFrame's Parquet scan. AQE must be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_batch_scans_small_fraction_of_stored_rows(
    spark, tmp_path, deliver, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    pages = [(n, at(10 * n), f"v{n}", None, [thread("a")]) for n in range(800)]
    comments_job = comments.CollectComments(spark, f"{tmp_path}/comments")
    sessions_job = comments.FetchSessions(spark, f"{tmp_path}/sessions")
    for batch_pages in (pages[::2], pages[1::2]):
        deliver(comments_job, comment_pages=batch_pages)
        deliver(sessions_job)
    comments_job.settle()
    sessions_job.settle()

    configure("spark.sql.adaptive.enabled", "false")
    time_bucket = int(at(70).timestamp()) // 300
    batch = create_small_frame(
        spark, [("v7", time_bucket)], "video_id string, part long"
    )
    stored_comments = comments_job.comments.read(
        where=comments.build_bucket_filter(batch)
    )
    for result in (stored_comments, sessions_job.sessions_near(batch)):
        assert ("v7",) in rows(result, "video_id")
        assert count_scanned_rows(result) < len(pages) / 8
