"""DataFrame checkpointing and caching helpers that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelscope.session import resolve_run_dir, ensure_shared_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    ensure_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_storage(
    frame: DataFrame, compression: str | None = None
) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory, for use in iterative joins.

    A checkpoint inherits its plan's size estimate, and joins multiply those estimates. In a loop
    they soon reach millions of digits and stall planning. A Parquet table reports its actual size.
    """
    spark = frame.sparkSession
    path = resolve_run_dir(spark)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
