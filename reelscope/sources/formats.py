"""Lossless readers and writers for Parquet, CSV and JSON Lines.

Writers overwrite the output at a path by committing a new version. Readers accept both versioned
paths and unversioned external files.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import StructType

from reelscope.sources.versions import VersionedFolder, current_folders

BYTE_ORDER_MARK = "\ufeff"

# Spark's default format would truncate timestamps to milliseconds.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
CSV_ROWS_PER_FILE = 500_000

_LOGGED_ROWS = 50
_log = logging.getLogger(__name__)


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""

    def null_if_nan(name: str) -> Column:
        return when(~isnan(name), col(name))

    return frame.withColumns(
        {
            name: null_if_nan(name)
            for name, dtype in frame.dtypes
            if dtype in ("double", "float")
        }
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table. Declared columns missing from its files are read as null."""
    return spark.read.schema(schema).parquet(*current_folders(spark, path))


def publish(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` as the Parquet table at ``path`` and return the written table."""
    with VersionedFolder(frame.sparkSession, path).new_version() as version_dir:
        frame.write.partitionBy(*partition_by).parquet(version_dir)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(version_dir)
        .select(*frame.columns)
    )


def report(frame: DataFrame, path: str) -> DataFrame:
    """Publish a small, fixed-size summary as a single Parquet file and log its rows."""
    published_df = publish(frame.coalesce(1), path)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s\n%s",
            path,
            published_df.limit(_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return published_df


def write_csv(frame: DataFrame, path: str, byte_order_mark: bool = True) -> None:
    """Write UTF-8 CSV files with a header. The BOM lets spreadsheets detect the encoding.

    Null and NaN are written as an empty field, and the empty string as ``""``.
    """
    first_col, *other_cols = frame.columns
    header = [
        BYTE_ORDER_MARK + first_col if byte_order_mark else first_col,
        *other_cols,
    ]
    with VersionedFolder(frame.sparkSession, path).new_version() as version_dir:
        writer = nan_to_null(frame).toDF(*header).write
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
            version_dir
        )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``. A header mismatch or malformed row fails the job."""
    # Spark reads any value equal to nullValue as null, quoted or not. With a sentinel that
    # matches no value, only an empty unquoted field is null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(current_folders(spark, path))


def write_json_lines(frame: DataFrame, path: str) -> None:
    """Write one JSON document per row, omitting null fields."""
    with VersionedFolder(frame.sparkSession, path).new_version() as version_dir:
        frame.write.options(**JSON_WRITE_OPTIONS, ignoreNullFields=True).json(
            version_dir
        )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines, failing on malformed lines. Missing fields are null; extras are ignored."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(current_folders(spark, path))
    )


def read_documents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a document store export with ``schema``, dropping ``_id`` and converting NaN to null."""
    return nan_to_null(read_json_lines(spark, path, schema).drop("_id"))
