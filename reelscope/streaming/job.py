"""Base class and shared helpers for streaming jobs.

Pages can arrive days late and must still be counted, so there is no watermark and no result is
ever final. Results are therefore kept in stored tables, where a batch writes only the rows it
changes. Writes are labelled with their batch for idempotency: a batch replayed after a crash
skips the writes it already completed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelscope.collection.pages import deduplicate_pages
from reelscope.operators.lineage import materialize
from reelscope.session import run_concurrently
from reelscope.sources.landing import land, stream_landed
from reelscope.sources.store import KeyedTable
from reelscope.sources.tables import read_table

BATCH_FILES = 10_000


class StreamJob(ABC):
    """A job that streams ``inputs`` from a landing directory into tables under ``store_dir``."""

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the inputs into the stream whose micro-batches are passed to ``absorb``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables, tagging every write with ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, landing_dir: str, batch_files: int = BATCH_FILES, **trigger
    ) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to Spark, as in ``availableNow=True``."""
        streams = [
            stream_landed(self.spark, landing_dir, name, batch_files)
            for name in self.inputs
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store_dir}/_progress")
            .foreachBatch(
                lambda batch, batch_id: self.absorb(batch, f"batch-{batch_id}")
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_dir: str, batch_files: int = BATCH_FILES) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, batch_files, availableNow=True).awaitTermination()

    def settle(self) -> None:
        """Compact the job's public tables to one row per key. The job must not be running."""
        public_attrs = [
            value for name, value in vars(self).items() if not name.startswith("_")
        ]
        run_concurrently(
            self.spark, *[t.compact for t in public_attrs if isinstance(t, KeyedTable)]
        )


class SeenPages:
    """Deduplicate pages across batches by request number, to prevent double counting."""

    def __init__(self, spark: SparkSession, store_dir: str):
        path = f"{store_dir}/seen_pages"
        self._numbers = KeyedTable(
            spark, path, "fetch_no long", ["fetch_no"], sorted_by="fetch_no"
        )

    @contextmanager
    def unseen(self, batch: DataFrame, label: str) -> Iterator[DataFrame]:
        """Yield the batch's new pages and mark them as seen once the ``with`` block succeeds."""
        pages = new_pages = materialize(deduplicate_pages(batch))
        if self._numbers.exists():
            # Request numbers increase, so a range filter lets the scan skip nearly all older files.
            min_fetch_no, max_fetch_no = pages.agg(
                F.min("fetch_no"), F.max("fetch_no")
            ).first()
            seen = self._numbers.read().filter(
                col("fetch_no").between(min_fetch_no, max_fetch_no)
            )
            new_pages = pages.join(seen, "fetch_no", "left_anti")
        yield new_pages
        self._numbers.upsert(new_pages, label)


def replay(job: StreamJob, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Backfill a new job from the archived tables in ``data_dir`` and return its result.

    Rows are split by hash into ``deliveries`` chunks and written to the job's ``landing``
    directory out of order. The job stops after each chunk, which exercises late data and
    restarts. Its public tables are compacted at the end.
    """
    landing_dir = f"{job.store_dir}/landing"
    for delivery in range(deliveries):
        for name in job.inputs:
            table = read_table(job.spark, data_dir, name)
            in_delivery = pmod(xxhash64(table.columns[0]), lit(deliveries)) == delivery
            land(table.filter(in_delivery), landing_dir, name)
        job.catch_up(landing_dir)
    job.settle()
    return job.result()
