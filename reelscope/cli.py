"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelscope.catalog import all_queries
from reelscope.plans import analyse, collect, prepare, refresh, upkeep
from reelscope.plans.full_run import run_pipeline
from reelscope.plans.resumable import score_and_clean
from reelscope.plans.word_lists import load_word_lists
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.session import build_session
from reelscope.sources import schemas
from reelscope.sources.formats import publish, read_csv, read_parquet
from reelscope.sources.landing import land_tables, read_landed
from reelscope.sources.store import VideoStore
from reelscope.sources.tables import read_table
from reelscope.sources.versions import SupersededRows, VersionedFolder, current_folders
from reelscope.streaming import comments, crawl, sentiment
from reelscope.streaming.job import StreamJob

Arguments = argparse.Namespace

_FOLDER_HELP = {
    "landing": "folder of landed JSON Lines, with a subfolder per table",
    "data": "folder of input tables, each named <table>.parquet",
    "words": "data folder that holds the lexicon, the modifiers and the stop words",
    "store": "folder of the tables that the job maintains",
    "input": "the table or files to read",
    "model": "folder of a saved model or of fitted features",
    "output": "folder for results and reports",
}

_PAGE_STREAMS = {
    "collect-comments": comments.CollectComments,
    "fetch-sessions": comments.FetchSessions,
    "first-seen-videos": crawl.FirstSeenVideos,
    "hits-with-counters": crawl.HitsWithCounters,
    "latest-counters": crawl.LatestCounters,
    "trending-tags": crawl.TrendingTags,
}
_SCORING_STREAMS = ("video-sentiment", "hourly-sentiment")


def _limit(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _crawl_settings(args: Arguments) -> collect.CrawlSettings:
    return collect.CrawlSettings(args.search_term, args.video_limit, args.comment_limit)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run every stage, from landed pages to the model table and its analyses."""
    settings = _crawl_settings(args)
    run_pipeline(
        spark, args.landing, args.words, args.output, settings, args.full_rules
    )


def _collect(spark: SparkSession, args: Arguments) -> None:
    """Replace the stored videos and comments by those of a landed crawl."""
    collect.collect(spark, args.landing, args.store, args.output, _crawl_settings(args))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Fill a store with the videos_raw and comments_raw of a data folder."""
    VideoStore(spark, args.store).load(args.data)


def _load_words(spark: SparkSession, args: Arguments) -> None:
    """Set up the word tables from a tab-separated sentiment lexicon and your stop words."""
    load_word_lists(spark, args.input, args.words, args.stop_words)


def _load_lines(spark: SparkSession, args: Arguments) -> None:
    """Load a data folder's landed_lines as typed page tables, and quarantine the bad lines."""
    collect.load_lines(read_table(spark, args.data, "landed_lines"), args.output)


def _land(spark: SparkSession, args: Arguments) -> None:
    """Add a data folder's three page tables to a landing folder."""
    land_tables(spark, args.data, schemas.PAGE_TABLES, args.landing)


def _load_export(spark: SparkSession, args: Arguments) -> None:
    """Load a document store's JSON export of videos as a typed table."""
    collect.load_export(spark, args.input, args.output)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a landed crawl to the stored videos."""
    pages = read_landed(spark, args.landing, "search_pages")
    responses = read_landed(spark, args.landing, "stats_responses")
    settings = collect.CrawlSettings(args.search_term, args.video_limit)
    refresh.append_crawl(
        VideoStore(spark, args.store).videos, pages, responses, settings
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a landed crawl into the store's table of one row per video."""
    current = refresh.current_videos(VideoStore(spark, args.store))
    pages = read_landed(spark, args.landing, "search_pages")
    current.merge_crawl(
        pages, read_landed(spark, args.landing, "stats_responses"), args.output
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge a landed crawl into a scored store, score its new comments, and clean again."""
    store = VideoStore(spark, args.store)
    dictionary = read_dictionary(spark, args.words)
    landed = tuple(
        read_landed(spark, args.landing, name) for name in schemas.PAGE_TABLES
    )
    options = args.output, args.full_rules, args.comment_limit
    upkeep.refresh_store(store, landed, dictionary, *options)


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Drop the videos that the platform no longer serves, with their comments, from the store."""
    responses = read_landed(spark, args.landing, "stats_responses")
    upkeep.purge_removed(VideoStore(spark, args.store), responses)


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Score the stored comments and roll them up into the stored videos."""
    prepare.enrich(
        spark, args.store, args.words, args.output, args.full_rules, args.comment_limit
    )


def _score_day(spark: SparkSession, args: Arguments) -> None:
    """File the store's new comments by day, and score only the newest day."""
    daily = refresh.DailyComments(spark, f"{args.store}/daily_comments")
    daily.catch_up(VideoStore(spark, args.store).comments.read())
    daily.score_newest_day(read_dictionary(spark, args.words), args.full_rules)


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Score, enrich and clean, reusing the stages that the output folder already holds."""
    score_and_clean(spark, args.data, args.output, args.full_rules, args.comment_limit)


def _check(spark: SparkSession, args: Arguments) -> None:
    """Check and profile a stored video table."""
    prepare.check_table(spark, args.input, args.output)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a stored video table and hand it off as CSV."""
    prepare.clean_table(spark, args.input, args.output)


def _features(spark: SparkSession, args: Arguments) -> None:
    """Build the model table from cleaned CSV files."""
    prepare.build_features(spark, args.input, args.words, args.output)


def _apply_features(spark: SparkSession, args: Arguments) -> None:
    """Transform a stored video table with features fitted earlier."""
    prepare.apply_features(
        read_parquet(spark, args.input, schemas.VIDEO), args.model, args.output
    )


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Write statistics, correlations and models for cleaned CSV files."""
    analyse.analyse(read_csv(spark, args.input, schemas.CLEAN_VIDEO), args.output)


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved linear model to cleaned CSV files."""
    analyse.predict_views(
        read_csv(spark, args.input, schemas.CLEAN_VIDEO), args.model, args.output
    )


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    if args.job in _PAGE_STREAMS:
        return _PAGE_STREAMS[args.job](spark, args.store)
    if args.data is None:
        raise SystemExit(f"{args.job} needs --data for its word lists")
    dictionary = read_dictionary(spark, args.data)
    if args.job == "video-sentiment":
        return sentiment.VideoSentiment(spark, args.store, dictionary, args.full_rules)
    videos = read_table(spark, args.data, "videos_raw")
    return sentiment.HourlySentiment(
        spark, args.store, dictionary, videos, args.full_rules
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a streaming job's tables current, once or continually."""
    job = _build_stream_job(spark, args)
    if args.every:
        job.start(args.landing, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.landing)


def _settle(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a stopped streaming job's tables with one row per key, for any reader."""
    _build_stream_job(spark, args).settle()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a streaming job's current result as plain Parquet to a new folder."""
    _build_stream_job(spark, args).result().write.parquet(args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder, and show or store its result."""
    query = all_queries()[args.name]
    writes = "output_dir" in inspect.signature(query).parameters
    result = query(spark, args.data, args.output) if writes else query(spark, args.data)
    if args.output:
        publish(result, f"{args.output}/result")
    else:
        result.show(50)


def _folders(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that hold an output now, or those that it no longer needs."""
    if args.obsolete:
        folders = VersionedFolder(spark, args.input).obsolete_folders()
    else:
        folders = current_folders(spark, args.input)
    for folder in folders:
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets ``run`` to the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="reelscope", description="Short-video analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        return added

    everything = command(_run, "landing", "words", "output")
    collecting = command(_collect, "landing", "store", "output")
    appending = command(_append, "landing", "store")
    defaults = collect.CrawlSettings()
    for added in (everything, collecting, appending):
        added.add_argument("--search-term", default=defaults.search_term)
        added.add_argument(
            "--video-limit", type=_limit, help="keep only the first hits"
        )
    rolling_up = [
        everything,
        command(_enrich, "store", "words", "output"),
        command(_refresh, "landing", "store", "words", "output"),
        command(_resume, "data", "output"),
    ]
    for added in (collecting, *rolling_up):
        added.add_argument(
            "--comment-limit", type=_limit, default=defaults.comment_limit
        )
    stream = command(_stream, "landing", "store")
    stream.add_argument(
        "--every", help="keep running, with a batch as often as '1 minute'"
    )
    streaming = [stream, command(_settle, "store"), command(_export, "store", "output")]
    for added in streaming:
        added.add_argument("job", choices=[*_PAGE_STREAMS, *_SCORING_STREAMS])
        added.add_argument(
            "--data", help="data folder with the word lists and videos_raw"
        )
    for added in (*rolling_up, command(_score_day, "store", "words"), stream):
        added.add_argument(
            "--full-rules", action="store_true", help="also score idioms and hedges"
        )
    parser.set_defaults(full_rules=False)
    command(_load, "data", "store")
    loading = command(_load_words, "input", "words")
    loading.add_argument("--stop-words", help="file with one stop word per line")
    command(_load_lines, "data", "output")
    command(_land, "data", "landing")
    command(_load_export, "input", "output")
    command(_merge, "landing", "store", "output")
    command(_purge, "landing", "store")
    command(_check, "input", "output")
    command(_clean, "input", "output")
    command(_features, "input", "words", "output")
    command(_apply_features, "input", "model", "output")
    command(_analyse, "input", "output")
    command(_predict, "input", "model", "output")
    query = command(_query, "data")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output", help="folder for the result and whatever else it writes"
    )
    command(_folders, "input").add_argument("--obsolete", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name. Reports are also shown in the log."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelscope").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, schemas.SchemaMismatch, SupersededRows) as problem:
        raise SystemExit(f"reelscope: {problem}") from problem
