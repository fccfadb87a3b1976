"""Many-to-one joins that salt hot keys, and broadcast joins guarded by a size check."""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from reelscope.operators.lineage import materialize
from reelscope.operators.small import create_small_frame

# Limit each salt bucket of a hot key to 1/N of an average shuffle partition...
PIECES_PER_PARTITION = 4
# ...but buckets with fewer rows than this are not worth the overhead.
MIN_PIECE_ROWS = 500
BROADCAST_BYTES = 32 * 1024 * 1024

_HOT_KEY = "_hot_key"
_PIECES = "_pieces"
_SALT = "_salt"


def spread(scan_df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has more partitions than cores is returned unchanged, so a large table is
    never shuffled for this. Later steps that group or join by ``unique_key`` reuse the shuffle.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if (
        scan_df.rdd.getNumPartitions() > parallelism
        or 2 * len(scan_df.inputFiles()) >= parallelism
    ):
        return scan_df
    return scan_df.repartition(parallelism, *unique_key)


class HotKeys:
    """The skewed keys of a DataFrame and the number of salt buckets for each.

    Detection takes one pre-aggregated pass over the key columns. Fewer than ``n`` keys can each
    hold more than ``1/n`` of the rows, so the number of hot keys is bounded by the number of
    shuffle partitions, regardless of data size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        spark = df.sparkSession
        max_hot_keys = PIECES_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        # Keys are identified by hash. On a collision both keys are salted, which is harmless.
        counts_df = df.select(xxhash64(*keys).alias(_HOT_KEY)).rollup(_HOT_KEY).count()
        candidates_df = counts_df.filter(col("count") > MIN_PIECE_ROWS).orderBy(
            desc("count")
        )
        counts = dict(candidates_df.take(max_hot_keys + 1))
        bucket_size = max(counts.pop(None, 0) / max_hot_keys, MIN_PIECE_ROWS)
        hot_keys = [
            (key, math.ceil(n / bucket_size))
            for key, n in counts.items()
            if n > bucket_size
        ]
        self._pieces = (
            create_small_frame(spark, hot_keys, f"{_HOT_KEY} long, {_PIECES} long")
            if hot_keys
            else None
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Run ``lookup_join`` with these hot keys, for a DataFrame joined more than once."""
        if self._pieces is None:
            return df.join(lookup_df, list(keys), how)
        num_buckets = coalesce(_PIECES, lit(1))
        salted_df = self._with_pieces(df, keys).withColumn(
            _SALT, pmod(xxhash64(*salt_cols), num_buckets)
        )
        replicated_df = self._with_pieces(lookup_df, keys).withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        return (
            salted_df.drop(_PIECES)
            .join(replicated_df.drop(_PIECES), [*keys, _SALT], how)
            .drop(_SALT)
        )

    def split(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split into regular-key and hot-key rows. The latter is ``None`` if no key is hot."""
        if self._pieces is None:
            return df, None
        flagged_df = self._with_pieces(df, keys)
        is_hot = col(_PIECES).isNotNull()
        return flagged_df.filter(~is_hot).drop(_PIECES), flagged_df.filter(is_hot).drop(
            _PIECES
        )

    def _with_pieces(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        hashed_df = df.withColumn(_HOT_KEY, xxhash64(*keys))
        return hashed_df.join(broadcast(self._pieces), _HOT_KEY, "left").drop(_HOT_KEY)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting the hot keys.

    Adaptive query execution does not split a skewed join whose other side was just aggregated by
    the same key, which is how nearly every lookup is built. The salt is a hash of ``salt_cols``,
    so it is deterministic across task retries. These columns should distinguish rows within a key.
    ``df`` is read twice: pass a scan or a materialized DataFrame. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``.
    """
    return HotKeys(df, keys).join(df, lookup_df, keys, salt_cols, how)


class LookupTable:
    """A typically small table with one row per key, such as a word list.

    Its size is measured once. Joins broadcast it if it is small, and are salted otherwise.
    """

    def __init__(self, entries: DataFrame, key: str):
        self.entries = entries
        self.key = key
        size_bytes = entries.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        self.bytes = size_bytes or 0

    @classmethod
    def of_values(cls, df: DataFrame, column: str) -> LookupTable:
        """Build a lookup table from the distinct values of a column."""
        return cls(materialize(df.select(column).distinct()), column)

    def subset(self, entries: DataFrame) -> LookupTable:
        """Return a copy holding a subset of the entries, reusing the original size estimate."""
        table = copy.copy(self)
        table.entries = entries
        return table

    def join(
        self, df: DataFrame, on: str, how: str, entry_col: str | None = None
    ) -> DataFrame:
        """Join ``df`` by its column ``on``, adding the match as a struct ``entry_col`` if given."""
        fields = self.entries.drop(self.key).columns if entry_col else []
        lookup_df = self.entries.select(col(self.key).alias(on), *fields)
        if self.bytes <= BROADCAST_BYTES:
            joined_df = df.join(broadcast(lookup_df), on, how)
        else:
            joined_df = lookup_join(df, lookup_df, [on], df.columns, how)
        return (
            joined_df.withColumn(entry_col, struct(*fields)).drop(*fields)
            if entry_col
            else joined_df
        )
