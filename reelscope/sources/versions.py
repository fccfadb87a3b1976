"""Versioned output directories with atomic commits.

Each write goes to a new ``table_version=...`` subdirectory and is committed by creating an empty
marker of the same name in ``_commits``. Readers therefore never see partial output, a table can be
rebuilt from itself, and no file is ever moved or deleted, which suits object stores. Each
directory supports one writer at a time.

A reader that ignores the commit log treats versions as partitions, which is correct only while all
of them are live. Before that stops being true, a guard file is added in a conflicting partition
directory, so such a read fails instead of returning stale and current rows together.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

VERSION_COLUMN = "table_version"

# Snapshot versions hold the whole table: new content, or an updated copy of its existing rows.
FULL = "full"
REWRITE = "rewrite"
# Delta versions hold a change: additional rows, or rows that supersede earlier ones.
APPEND = "append"
PATCH = "patch"

_GUARD_FILE = "has_superseded_rows=see_README/README.txt"
_GUARD_TEXT = (
    b"Do not read this table's whole folder. Run: python -m reelscope folders --help\n"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Works on any file system Spark can access."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


class Version(NamedTuple):
    """Metadata for one committed write."""

    number: int
    kind: str
    folder: str
    label: str


class SupersededRows(ValueError):
    """Raised when a table contains superseded rows that only its owning job can resolve."""


class VersionedFolder:
    """Manages the committed versions under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = f"{self.path}/_commits"

    def is_versioned(self) -> bool:
        """Return whether a versioned write was ever started here, committed or not."""
        return exists(self.spark, self._commits)

    def newest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._newest_first(), None)

    def live(self) -> list[Version]:
        """Return the latest snapshot and all subsequent deltas, in commit order."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.kind in (FULL, REWRITE):
                break
        return versions[::-1]

    def holds(self, kind: str, label: str) -> bool:
        """Return whether the table includes the delta with this label, even after a rewrite."""
        return bool(self._held(kind, _validate_label(label)))

    def labels(self, kind: str, prefix: str) -> list[str]:
        """Return the labels starting with ``prefix`` of the deltas included in the table."""
        return [
            version.label for version in self._held(kind, f"{_validate_label(prefix)}*")
        ]

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned version directories that a retention policy may delete."""
        live_versions = self.live()
        if not live_versions:
            return []
        live_dirs = {version.folder for version in live_versions}
        names = list_folder(self.spark, self.path)
        paths = [
            f"{self.path}/{name}" for name in names if name.startswith(VERSION_COLUMN)
        ]
        return [
            path
            for path in paths
            if path < live_versions[-1].folder and path not in live_dirs
        ]

    @contextmanager
    def new_version(self, kind: str = FULL, label: str = "") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        make_folder(self.spark, self._commits)
        prev_version = self.newest()
        number = prev_version.number + 1 if prev_version else 1
        attempt_id = uuid.uuid4().hex[:8]
        name = "-".join(
            filter(None, [f"{number:08d}", kind, attempt_id, _validate_label(label)])
        )
        if (prev_version and kind != APPEND) or self._matching(
            self._folder(f"{number:08d}-*")
        ):
            self._stop_plain_readers()
        yield self._folder(name)
        if self.newest() != prev_version:
            raise RuntimeError(
                f"{self.path} was changed by another writer; nothing was committed"
            )
        fs, marker_path = _get_fs_and_path(self.spark, f"{self._commits}/{name}")
        fs.create(marker_path, False).close()

    def _newest_first(self, pattern: str = "*") -> Iterator[Version]:
        """Yield matching versions, newest first.

        Commit markers are already sorted and are parsed lazily, so a long history adds little cost.
        """
        for marker in reversed(self._matching(f"{self._commits}/{pattern}")):
            name = marker.getPath().getName()
            number, kind, _attempt_id, *label_parts = name.split("-")
            yield Version(int(number), kind, self._folder(name), "-".join(label_parts))

    def _held(self, kind: str, label_pattern: str) -> list[Version]:
        deltas = list(self._newest_first(f"????????-{kind}-????????-{label_pattern}"))
        last_overwrite = deltas and next(self._newest_first(f"????????-{FULL}-*"), None)
        return [
            delta for delta in deltas if not last_overwrite or last_overwrite < delta
        ]

    def _matching(self, pattern: str) -> Sequence:
        fs, glob_path = _get_fs_and_path(self.spark, pattern)
        return fs.globStatus(glob_path) or []

    def _stop_plain_readers(self) -> None:
        fs, guard_path = _get_fs_and_path(self.spark, f"{self.path}/{_GUARD_FILE}")
        if not fs.exists(guard_path):
            with closing(fs.create(guard_path)) as stream:
                stream.write(_GUARD_TEXT)

    def _folder(self, name: str) -> str:
        return f"{self.path}/{VERSION_COLUMN}={name}"


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the live version directories under ``path``, or ``[path]`` if it is unversioned."""
    versioned_dir = VersionedFolder(spark, path)
    if not versioned_dir.is_versioned():
        return [path]
    live_versions = versioned_dir.live()
    if not live_versions:
        raise FileNotFoundError(f"{path} has no finished write")
    if any(version.kind == PATCH for version in live_versions[1:]):
        raise SupersededRows(
            f"{path} holds superseded rows; settle it, or read it through its job"
        )
    return [version.folder for version in live_versions]
