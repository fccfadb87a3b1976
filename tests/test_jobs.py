"""Tests for job outputs and idempotency."""

from datetime import timedelta
from pathlib import Path

import pytest

from reelscope.cleaning.queries import cleaning_rejects
from reelscope.cli import main
from reelscope.collection.pages import with_arrival_number
from reelscope.collection.queries import failed_comment_pages
from reelscope.operators.small import create_small_frame
from reelscope.plans import collect, prepare, refresh, upkeep
from reelscope.plans.resumable import RunStopped, score_and_clean
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sources import schemas
from reelscope.sources.formats import read_csv
from reelscope.sources.landing import land_tables
from reelscope.sources.store import VideoStore
from reelscope.sources.tables import read_table
from tests.awkward import START, WORD_LISTS, hit, statistics, thread, write_data_folder
from tests.compare import rows


@pytest.fixture(scope="module")
def landing_dir(spark, tiny_dir):
    return land_tables(spark, tiny_dir, schemas.PAGE_TABLES)


@pytest.fixture
def store(spark, tiny_dir, tmp_path):
    store = VideoStore(spark, f"{tmp_path}/store")
    store.load(tiny_dir)
    return store


def test_collect_is_idempotent(spark, landing_dir, tmp_path, written):
    settings = collect.CrawlSettings(video_limit=30, comment_limit=2)
    first, second = (
        collect.collect(
            spark, landing_dir, f"{tmp_path}/store", str(tmp_path), settings
        )
        for _ in range(2)
    )
    assert rows(first.videos) == rows(second.videos)
    assert rows(first.comments) == rows(second.comments)
    assert second.videos.count() + written("dropped_hits").count() == 30
    assert max(rows(second.comments.groupBy("video_id").count(), "count")) == (2,)
    counts = dict(rows(written("collect_counts"), "stage", "row_count"))
    assert counts == {
        "videos": second.videos.count(),
        "comments": second.comments.count(),
    }
    assert written("failed_pages").count() > 0
    snapshot_df = read_csv(spark, f"{tmp_path}/raw_csv", second.snapshot.schema)
    assert rows(snapshot_df) == rows(second.snapshot)


@pytest.mark.parametrize("farthest", [9, 2**63 - 1])
def test_arrival_numbers_increase_with_fetch_number_and_position(spark, farthest):
    positions = [(-5, 0), (-5, 70_000), (-4, 0), (farthest, 3)]
    items_df = create_small_frame(spark, positions, "fetch_no bigint, item_pos int")
    seq_numbers = [
        seq for *_, seq in rows(with_arrival_number(items_df, "seq", items_df))
    ]
    assert seq_numbers == sorted(set(seq_numbers)) and len(seq_numbers) == 4


def test_enrich_is_idempotent(spark, tiny_dir, tmp_path, store):
    def run_enrich():
        enriched_df = prepare.enrich(
            spark, f"{tmp_path}/store", tiny_dir, str(tmp_path)
        )
        assert rows(
            read_csv(spark, f"{tmp_path}/scored_csv", enriched_df.schema)
        ) == rows(enriched_df)
        return rows(enriched_df), rows(store.videos.read()), rows(store.comments.read())

    assert run_enrich() == run_enrich()
    videos_df = read_table(spark, tiny_dir, "videos_raw")
    assert rows(store.videos.read(), *videos_df.columns) == rows(videos_df)
    unscored_df = read_table(spark, tiny_dir, "comments_raw").drop("sentiment_score")
    assert rows(store.comments.read(), *unscored_df.columns) == rows(unscored_df)


def test_append_crawl_is_idempotent_and_preserves_existing_files(
    spark, tiny_dir, store
):
    pages_df = read_table(spark, tiny_dir, "search_pages")
    responses_df = read_table(spark, tiny_dir, "stats_responses")
    existing_files = set(store.videos.read().inputFiles())
    refresh.append_crawl(store.videos, pages_df, responses_df)
    first_run_rows = rows(store.videos.read())
    refresh.append_crawl(store.videos, pages_df.union(pages_df), responses_df)
    assert rows(store.videos.read()) == first_run_rows
    assert existing_files < set(store.videos.read().inputFiles())


def test_repeated_merge_leaves_values_unchanged(landing_dir, tmp_path, store, written):
    def run_merge():
        main(
            f"merge --landing {landing_dir} --store {tmp_path}/store --output {tmp_path}".split()
        )
        action_counts = dict(rows(written("merge_counts")))
        return rows(written("store/current_videos").drop("action")), action_counts

    (first_rows, first_counts), (second_rows, second_counts) = run_merge(), run_merge()
    assert first_rows == second_rows
    assert sum(first_counts.values()) == len(first_rows)
    assert first_counts["inserted"] > 0 and "inserted" not in second_counts


def test_score_newest_day_rewrites_only_latest_partition(spark, tiny_dir, tmp_path):
    daily = refresh.DailyComments(spark, str(tmp_path))
    daily.load(read_table(spark, tiny_dir, "comments_raw"))
    initial_partitions = daily.partitions()
    daily.score_newest_day(read_dictionary(spark, tiny_dir))
    first_run_rows = rows(daily.read())
    daily.score_newest_day(read_dictionary(spark, tiny_dir))
    assert rows(daily.read()) == first_run_rows
    changed_days = [
        day
        for day, path in daily.partitions().items()
        if initial_partitions[day] != path
    ]
    assert changed_days == [max(initial_partitions)]


def test_restart_reuses_only_completed_stages(spark, tiny_dir, tmp_path, written):
    with pytest.raises(RunStopped):
        score_and_clean(spark, tiny_dir, str(tmp_path), stop_in="enriched")
    # Corrupt the uncommitted files so that the run fails if it reads them.
    uncommitted_files = list(Path(tmp_path, "enriched").rglob("*.parquet"))
    assert uncommitted_files
    for file in uncommitted_files:
        file.write_bytes(b"half")
    resumed_rows = rows(score_and_clean(spark, tiny_dir, str(tmp_path)))
    assert rows(written("reused_stages").filter("reused"), "stage") == [("scored",)]
    assert rows(score_and_clean(spark, tiny_dir, str(tmp_path))) == resumed_rows
    assert written("reused_stages").filter("reused").count() == 3


def test_every_line_is_either_loaded_or_quarantined(
    spark, awkward_dir, tmp_path, written
):
    lines_df = read_table(spark, awkward_dir, "landed_lines")
    status_df = collect.load_lines(lines_df, str(tmp_path))
    loaded_df = status_df.filter("status IN ('ok', 'failed')")
    for endpoint, name in schemas.ENDPOINT_TABLES.items():
        expected = rows(loaded_df.filter(loaded_df.endpoint == endpoint), "fetch_no")
        assert rows(read_table(spark, str(tmp_path), name), "fetch_no") == expected
    rejected_df = lines_df.join(loaded_df, "line_no", "left_anti")
    assert rows(written("quarantine").drop("status")) == rows(rejected_df)


def test_all_comment_pages_are_partitioned_by_outcome(
    spark, awkward_dir, tmp_path, written
):
    failed_comment_pages(spark, awkward_dir, str(tmp_path))
    pages_df = (
        read_table(spark, awkward_dir, "comment_pages").select("fetch_no").distinct()
    )
    assert rows(written("comment_pages"), "fetch_no") == rows(pages_df)
    partition_dirs = {path.name for path in tmp_path.rglob("outcome=*")}
    assert partition_dirs == {"outcome=kept", "outcome=dropped"}


def test_rejected_rows_are_quarantined_with_all_columns_and_counted(
    spark, awkward_dir, tmp_path, written
):
    rejected_df = cleaning_rejects(spark, awkward_dir, str(tmp_path))
    assert set(written("quarantine").columns) > set(schemas.ENRICHED_VIDEO.names)
    assert rows(written("reject_counts")) == rows(rejected_df.groupBy("reason").count())


def test_individual_commands_match_full_pipeline_run(
    landing_dir, tiny_dir, tmp_path, written
):
    steps_dir = f"{tmp_path}/steps"
    words_arg = f"--words {tiny_dir}"
    for command in [
        f"collect --landing {landing_dir} --store {steps_dir}/store",
        f"enrich --store {steps_dir}/store {words_arg}",
        f"check --input {steps_dir}/store/videos",
        f"clean --input {steps_dir}/store/videos",
        f"features --input {steps_dir}/cleaned_csv {words_arg}",
        f"analyse --input {steps_dir}/cleaned_csv",
        f"apply-features --input {steps_dir}/store/videos --model {steps_dir}/fitted_features",
        f"predict --input {steps_dir}/cleaned_csv --model {steps_dir}/linear_model",
    ]:
        main(f"{command} --output {steps_dir}".split())
    main(f"run --landing {landing_dir} {words_arg} --output {tmp_path}/all".split())

    for name in ("store/videos", "store/comments", "model_table", "feature_catalog"):
        assert rows(written(f"all/{name}")) == rows(written(f"steps/{name}"))
    expected_counts = {
        "statistics": 7,
        "correlations": 5,
        "linear_metrics": 2,
        "importances": 5,
        "audit": 6,
    }
    assert {
        name: written(f"all/{name}").count() for name in expected_counts
    } == expected_counts
    for name in ("raw_csv", "scored_csv", "cleaned_csv", "model_csv"):
        assert list(Path(tmp_path, "all", name).rglob("*.csv"))
    stage_dfs = {
        "loaded": written("steps/store/videos"),
        "cleaned": written("steps/model_table"),
    }
    counts = dict(rows(written("steps/clean_counts"), "stage", "row_count"))
    assert counts == {stage: df.count() for stage, df in stage_dfs.items()}
    assert written("steps/preview").count() == prepare.PREVIEW_ROWS
    assert written("steps/predictions").count() == written("steps/model_table").count()
    assert set(written("steps/new_features").columns) < set(
        written("steps/model_table").columns
    )


def test_commands_reject_invalid_input_before_writing(
    spark, tiny_dir, landing_dir, tmp_path
):
    with pytest.raises(SystemExit, match="title should be string but is missing"):
        main(
            f"clean --input {tiny_dir}/comments_raw.parquet --output {tmp_path}".split()
        )
    with pytest.raises(SystemExit, match="no finished write"):
        main(
            f"enrich --store {tmp_path} --words {tiny_dir} --output {tmp_path}".split()
        )
    path_args = f"--landing {landing_dir} --store {tmp_path} --output {tmp_path}"
    with pytest.raises(SystemExit):
        main(f"collect {path_args} --comment-limit 0".split())
    assert not list(tmp_path.iterdir())


def test_load_and_refresh_commands_write_output(spark, tiny_dir, tmp_path, written):
    (tmp_path / "export.json").write_text('{"_id": "1", "video_id": "v"}\n')
    store_arg = f"--store {tmp_path}/store"
    landing_arg = f"--landing {tmp_path}/landing"
    for command in [
        f"load-lines --data {tiny_dir} --output {tmp_path}/typed",
        f"land --data {tmp_path}/typed {landing_arg}",
        f"load --data {tiny_dir} {store_arg}",
        f"append {landing_arg} {store_arg}",
        f"score-day {store_arg} --words {tiny_dir} --full-rules",
        f"stream first-seen-videos {landing_arg} --store {tmp_path}/live",
        f"load-export --input {tmp_path}/export.json --output {tmp_path}",
        f"query min_max_scale --data {tiny_dir} --output {tmp_path}",
    ]:
        main(command.split())
    assert (
        written("store/videos").count()
        > read_table(spark, tiny_dir, "videos_raw").count()
    )
    daily = refresh.DailyComments(spark, f"{tmp_path}/store/daily_comments")
    assert daily.read().filter("sentiment_score <> 0").count() > 0
    for name in ("live/videos", "exported_videos", "result", "ranges"):
        assert written(name).count() > 0


def test_comment_limit_propagates_to_every_stage_output(spark, tmp_path, written):
    texts = [f"made-up text {i}" for i in range(300)]
    tables = WORD_LISTS | {
        "search_pages": [(1, START, "shorts", [hit("v")])],
        "stats_responses": [(2, START, "v", [statistics("9")])],
        "comment_pages": [(3, START, "v", None, list(map(thread, texts)))],
        "videos_raw": [(1, "v", "a title", None, None, 9, 1, 1)],
        "comments_raw": [(i, "v", text, 0.0, START) for i, text in enumerate(texts)],
    }
    data_dir = write_data_folder(tmp_path / "data", tables)
    options = f"--output {tmp_path} --comment-limit 250"
    landing_path = land_tables(spark, data_dir, schemas.PAGE_TABLES)
    main(f"run --landing {landing_path} --words {data_dir} {options}".split())
    main(f"resume --data {data_dir} {options}".split())
    for name in ("raw_csv", "scored_csv", "cleaned_csv"):
        (row,) = spark.read.csv(f"{tmp_path}/{name}", header=True).collect()
        assert row.comments == " | ".join(texts[:250])
    assert written("cleaned").first().comments == " | ".join(texts[:250])


def test_append_after_limited_append_adds_remaining_videos(spark, tiny_dir, tmp_path):
    crawl_dfs = [
        read_table(spark, tiny_dir, name)
        for name in ("search_pages", "stats_responses")
    ]

    def append_with_limits(*limits):
        videos_table = VideoStore(spark, f"{tmp_path}/{len(limits)}").videos
        for limit in limits:
            refresh.append_crawl(
                videos_table, *crawl_dfs, collect.CrawlSettings(video_limit=limit)
            )
        return rows(videos_table.read())

    assert append_with_limits(5, 3, 20, None, 20) == append_with_limits(None)


def test_score_day_ingests_new_days_and_late_arriving_comments(
    spark, awkward_dir, tmp_path
):
    store = VideoStore(spark, str(tmp_path))
    daily = refresh.DailyComments(spark, f"{tmp_path}/daily_comments")

    def append_and_score(seq, day):
        comment = (seq, "v", "good", 0.0, START + timedelta(days=day))
        store.comments.append(
            create_small_frame(spark, [comment], schemas.COMMENT), str(seq)
        )
        main(f"score-day --store {tmp_path} --words {awkward_dir}".split())
        return [
            score for _, score in rows(daily.read(), "comment_seq", "sentiment_score")
        ]

    assert append_and_score(1, day=0) == [0.4588]
    initial_partitions = daily.partitions()
    assert append_and_score(2, day=1) == [0.4588, 0.4588]
    assert initial_partitions.items() < daily.partitions().items()
    assert append_and_score(3, day=0) == [0.4588, 0.4588, 0.0]


def test_refresh_is_idempotent(tiny_dir, landing_dir, tmp_path, store, written):
    def run_refresh():
        path_args = (
            f"--landing {landing_dir} --store {store.folder} --output {tmp_path}"
        )
        main(f"refresh {path_args} --words {tiny_dir}".split())
        cleaned_rows = rows(written("store/cleaned_videos").drop("added_comments"))
        return (
            rows(store.comments.read()),
            cleaned_rows,
            written("refresh_counts").first(),
        )

    initial_comments = rows(store.comments.read())
    (comments, cleaned_rows, counts), second_run = run_refresh(), run_refresh()
    assert comments[: len(initial_comments)] == initial_comments
    assert len(comments) - len(initial_comments) == counts.added > 0
    assert second_run == (comments, cleaned_rows, (0, counts.added + counts.skipped))


def test_interrupted_purge_completes_on_retry_and_is_logged_once(
    spark, tmp_path, monkeypatch
):
    store = VideoStore(spark, str(tmp_path))
    store.videos.replace(
        create_small_frame(spark, zip(["gone", "gone", "back"]), "video_id string")
    )
    store.comments.replace(
        create_small_frame(spark, zip(["gone", "stray", "back"]), "video_id string")
    )
    responses = [
        ("gone", []),
        ("gone", None),
        ("stray", []),
        ("back", []),
        ("back", [None]),
    ]
    records = [
        (fetch_no, START, *response) for fetch_no, response in enumerate(responses)
    ]
    responses_df = create_small_frame(spark, records, schemas.STATS_RESPONSE)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.videos, "rewrite", lambda _: 1 / 0)
        upkeep.purge_removed(store, responses_df)
    upkeep.purge_removed(store, responses_df)
    assert rows(upkeep.purge_removed(store, responses_df)) == [
        ("back", None, 0, 0, 1, 1)
    ]
    log_df = upkeep.get_purge_log(spark, store.folder).read()
    assert rows(log_df) == [("gone", 0, 2, 1), ("stray", 2, 0, 1)]
