"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscope.sources import schemas
from reelscope.sources.formats import read_parquet
from reelscope.sources.versions import current_folders


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table after validating its stored schema against ``schema``."""
    schemas.check_schema(
        spark.read.parquet(*current_folders(spark, path)).schema, schema, path
    )
    return read_parquet(spark, path, schema)
