"""Count, filter and look up words in array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from reelscope.operators.keyed import update_by_key
from reelscope.operators.skew import LookupTable

# Word lists up to this size are inlined in the query plan, so filtering needs no join.
INLINE_BYTES = 64 * 1024
# Tables up to this size (about 100,000 words) are embedded in the query plan as a single literal.
CONSTANT_BYTES = 4 * 1024 * 1024
_BYTES_PER_BUCKET = 64


class WordTable(LookupTable):
    """A lookup table keyed by word that supports looking up every element of an array column."""

    @property
    def fits_in_plan(self) -> bool:
        """Whether the table is small enough for ``entries_of`` to embed it in the query plan."""
        return self.bytes <= CONSTANT_BYTES

    def entries_of(self, words: Column) -> Column:
        """Map each word in an array to a struct of the table's non-key columns, or null."""
        return transform(words, lambda word: self._buckets[self._bucket_of(word)][word])

    def join_entries(
        self, df: DataFrame, id_col: str, words: Column, name: str
    ) -> DataFrame:
        """Add the ``entries_of`` result as column ``name`` using joins, for a table of any size."""
        exploded_df = df.select(id_col, posexplode(words).alias("_at", "_word"))
        ordered_entries = sort_array(collect_list(struct("_at", "_entry")))["_entry"]
        grouped = self.join(exploded_df, "_word", "left", "_entry").groupBy(id_col)
        return update_by_key(df, grouped.agg(ordered_entries.alias(name)), id_col)

    @property
    def _bucket_count(self) -> int:
        return self.bytes // _BYTES_PER_BUCKET + 1

    def _bucket_of(self, word: Column | str) -> Column:
        return pmod(F.hash(word), lit(self._bucket_count))

    @cached_property
    def _buckets(self) -> Column:
        """The table as a literal array of hash-bucketed maps, since Spark map lookup is linear."""
        bucketed_df = self.entries.withColumn("_bucket", self._bucket_of(self.key))
        buckets: list[dict] = [{} for _ in range(self._bucket_count)]
        for entry in bucketed_df.dropna(subset=self.key).toArrow().to_pylist():
            bucket = entry.pop("_bucket")
            word = entry.pop(self.key)
            buckets[bucket][word] = {
                name: value for name, value in entry.items() if value is not None
            }
        schema = ArrayType(MapType(StringType(), self.entries.drop(self.key).schema))
        return from_json(lit(json.dumps(buckets)), schema)


def count_words(
    df: DataFrame,
    words: Column,
    name: str,
    keys: Sequence[str] = (),
    among: LookupTable | None = None,
) -> DataFrame:
    """Count each word's ``occurrences`` and the ``rows`` containing it, grouped by ``keys``.

    Each row emits its distinct words followed by all its words, so both counts are plain sums
    and no row ID has to be shuffled. ``among`` restricts the count to a given vocabulary.
    """
    arrays_df = df.select(*keys, words.alias("_all")).withColumn(
        "_once", array_distinct("_all")
    )
    exploded_df = arrays_df.select(
        *keys,
        array_size("_once").alias("_distinct"),
        posexplode(concat("_once", "_all")).alias("_at", name),
    )
    if among is not None:
        exploded_df = among.join(exploded_df, name, "left_semi")
    is_occurrence = col("_at") >= col("_distinct")
    return exploded_df.groupBy(name, *keys).agg(
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("rows"),
    )


def remove_words(
    df: DataFrame, id_col: str, column: str, excluded: LookupTable
) -> DataFrame:
    """Remove ``excluded`` words from an array column, preserving order and duplicates."""
    if excluded.bytes <= INLINE_BYTES:
        excluded_words = [
            word for (word,) in excluded.entries.select(excluded.key).collect()
        ]
        return df.withColumn(
            column, F.filter(column, lambda word: ~word.isin(excluded_words))
        )
    exploded_df = df.select(id_col, explode(array_distinct(column)).alias("_word"))
    matched_df = excluded.join(exploded_df, "_word", "left_semi")
    row_matches_df = matched_df.groupBy(id_col).agg(
        collect_list("_word").alias("_found")
    )
    no_matches = col("_found").isNull()
    filtered_words = F.filter(
        column, lambda word: no_matches | ~array_contains("_found", word)
    )
    return (
        update_by_key(df, row_matches_df, id_col)
        .withColumn(column, filtered_words)
        .drop("_found")
    )
