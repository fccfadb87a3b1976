"""Parquet tables that support overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, equal_null, struct, when
from pyspark.sql.types import BooleanType, StructField, StructType

from reelscope.operators.keyed import first_per_key
from reelscope.operators.skew import LookupTable
from reelscope.operators.small import create_small_frame
from reelscope.session import run_concurrently
from reelscope.sources import schemas
from reelscope.sources.tables import read_table
from reelscope.sources.versions import (
    APPEND,
    FULL,
    PATCH,
    REWRITE,
    VERSION_COLUMN,
    VersionedFolder,
    folder_bytes,
    list_folder,
)

# Minimum ratio of delta size to base version size for compacting a keyed table.
COMPACTION_THRESHOLD = 0.1

_TOMBSTONE_COLUMN = "_deleted"


class Table:
    """A table with a declared schema. Columns missing from older files are read as null."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.newest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_dirs = self._live_folders()
        if not live_dirs:
            raise FileNotFoundError(f"{self.path} has no finished write")
        return self._scan(live_dirs, self.schema).select(*self.schema.names)

    def _live_folders(self) -> list[str]:
        return [version.folder for version in self.versions.live()]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class StoredTable(Table):
    """A table that supports overwrite, rewrite and idempotent append."""

    _change_kind = APPEND

    def has(self, label: str) -> bool:
        """Return whether the table includes the append with this label."""
        return self.versions.holds(self._change_kind, label)

    def labels(self, prefix: str) -> list[str]:
        """Return the labels starting with ``prefix`` for which ``has`` is true."""
        return self.versions.labels(self._change_kind, prefix)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, resetting its append labels."""
        self._write(df, FULL)

    def rewrite(self, df: DataFrame) -> None:
        """Write an updated copy of the table's rows. Earlier appends still count as applied."""
        self._write(df, REWRITE)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows without modifying existing ones. A retry with the same label is a no-op."""
        if not self.has(label):
            self._write(df, self._change_kind, label)

    def _write(self, df: DataFrame, kind: str, label: str = "") -> None:
        with self.versions.new_version(kind, label) as version_dir:
            df.write.parquet(version_dir)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, whose upsert cost scales with the changed rows.

    An upsert writes only the changed rows as a delta. Reads deduplicate by key and keep the latest
    row, unless ``merge`` is given. ``merge`` must reduce any subset of the table's rows to one per
    key and be order-independent, for example by summing counts.

    After every ``compact_after`` upserts the table is compacted to one row per key, provided
    the deltas have reached ``COMPACTION_THRESHOLD`` of the base size. Large tables are therefore
    rarely rewritten, which keeps the amortized cost proportional to the changes.

    ``sorted_by`` names a key column to sort the files by, so that filters on it benefit from
    data skipping.
    """

    _change_kind = PATCH

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 32,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._merge = merge
        self._compact_after = compact_after
        self._sorted_by = sorted_by

    def read(
        self, among: LookupTable | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among`` on one of the key columns.

        ``where`` is pushed down to the scan, before deduplication. If it matches a row, it must
        also match all later versions of that row. The result is empty before the first write.
        """
        live_dirs = self._live_folders()
        if not live_dirs:
            return create_small_frame(self.spark, [], self.schema)
        df = self._scan(
            live_dirs,
            StructType([*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]),
        )
        if where is not None:
            df = df.filter(where)
        if among is not None:
            df = among.join(df, among.key, "left_semi")
        if len(live_dirs) > 1 and self._merge:
            return self._merge(df.select(*self.schema.names)).select(*self.schema.names)
        if len(live_dirs) > 1:
            df = first_per_key(df, self.key, [desc(VERSION_COLUMN)])
        return df.filter(col(_TOMBSTONE_COLUMN).isNull()).select(*self.schema.names)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, idempotently per label. Without ``merge``, its keys must be unique."""
        df = self._merge(df) if self._merge else df
        self._change(df.select(*self.schema.names), label)

    def swap(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Replace stored rows ``old_df`` with ``new_df``, once per label, writing only the diff."""
        if self._merge:
            raise ValueError("rows cannot be removed from a table that merges them")
        value_cols = [name for name in self.schema.names if name not in self.key]
        before_df = old_df.select(*self.key, struct(*value_cols).alias("_old"))
        after_df = new_df.select(*self.key, struct(*value_cols).alias("_new"))
        changed_df = before_df.join(after_df, self.key, "full").filter(
            ~equal_null("_old", "_new")
        )
        tombstone = when(col("_new").isNull(), True).alias(_TOMBSTONE_COLUMN)
        # A tombstone keeps the deleted row's values, so any filter matching the row matches it too.
        delta_df = changed_df.select(
            *self.key, coalesce("_new", "_old").alias("_last"), tombstone
        )
        self._change(delta_df.select(*self.key, "_last.*", _TOMBSTONE_COLUMN), label)

    def compact(self) -> None:
        """Rewrite the files with one row per key, so that any Parquet reader can use them."""
        if len(self._live_folders()) > 1:
            df = self.read()
            self.rewrite(df.orderBy(self._sorted_by) if self._sorted_by else df)

    def _change(self, df: DataFrame, label: str) -> None:
        df = df.sortWithinPartitions(self._sorted_by) if self._sorted_by else df
        self.append(df, label)
        base_dir, *delta_dirs = self._live_folders()
        if delta_dirs and len(delta_dirs) % self._compact_after == 0:
            delta_bytes = sum(
                folder_bytes(self.spark, delta_dir) for delta_dir in delta_dirs
            )
            if delta_bytes >= COMPACTION_THRESHOLD * folder_bytes(self.spark, base_dir):
                self.compact()


class PartitionedTable(Table):
    """A table partitioned by one column, whose partitions can be overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str,
    ):
        super().__init__(spark, path, schema)
        self.column = partition_col

    def partitions(self) -> dict[str, str]:
        """Map each partition value to its current directory, without reading any data."""
        prefix = f"{self.column}="
        return {
            name.removeprefix(prefix): f"{version.folder}/{name}"
            for version in self.versions.live()
            for name in list_folder(self.spark, version.folder)
            if name.startswith(prefix)
        }

    def read_partition(self, value: str) -> DataFrame:
        """Read one partition without listing the files of other partitions."""
        return self._scan([self.partitions()[value]], self.schema).select(
            *self.schema.names
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        with self.versions.new_version(PATCH) as version_dir:
            df.write.partitionBy(self.column).parquet(version_dir)

    def _live_folders(self) -> list[str]:
        return list(self.partitions().values()) or super()._live_folders()


class VideoStore:
    """The tables shared by the collection, scoring and feature jobs."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.folder = store_dir
        self.videos = StoredTable(spark, f"{store_dir}/videos", schemas.ENRICHED_VIDEO)
        self.comments = StoredTable(spark, f"{store_dir}/comments", schemas.COMMENT)

    def load(self, data_dir: str) -> None:
        """Overwrite the tables with ``videos_raw`` and ``comments_raw`` from ``data_dir``."""
        run_concurrently(
            self.spark,
            lambda: self.videos.replace(read_table(self.spark, data_dir, "videos_raw")),
            lambda: self.comments.replace(
                read_table(self.spark, data_dir, "comments_raw")
            ),
        )
