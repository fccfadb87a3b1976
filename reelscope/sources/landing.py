"""The landing zone, where a collector writes JSON Lines files to one subdirectory per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.skew import spread
from reelscope.session import resolve_run_dir, run_concurrently
from reelscope.sources import schemas
from reelscope.sources.formats import JSON_WRITE_OPTIONS, read_json_lines
from reelscope.sources.tables import read_table
from reelscope.sources.versions import make_folder


def land(frame: DataFrame, landing_dir: str, name: str) -> None:
    """Append rows to the landing zone as new files, for example to replay an archived crawl."""
    frame.write.mode("append").options(**JSON_WRITE_OPTIONS).json(
        f"{landing_dir}/{name}"
    )


def land_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    landing_dir: str | None = None,
) -> str:
    """Write archived page tables to the landing zone, as multiple files per table.

    Returns the landing directory, which defaults to a new one.
    """
    landing_dir = resolve_run_dir(spark, landing_dir)
    page_dfs = {name: spread(read_table(spark, data_dir, name)) for name in table_names}
    run_concurrently(
        spark, *[partial(land, df, landing_dir, name) for name, df in page_dfs.items()]
    )
    return landing_dir


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read all of a table's landing files with its declared schema."""
    return read_json_lines(spark, f"{landing_dir}/{name}", schemas.TABLES[name])


def stream_landed(
    spark: SparkSession, landing_dir: str, name: str, max_files: int
) -> DataFrame:
    """Stream a table's landing files, with at most ``max_files`` per micro-batch."""
    table_dir = f"{landing_dir}/{name}"
    make_folder(spark, table_dir)
    reader = spark.readStream.schema(schemas.TABLES[name])
    return reader.options(mode="FAILFAST", maxFilesPerTrigger=max_files).json(table_dir)
