"""Build model columns from the most frequent hashtags and title terms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_size,
    asc,
    col,
    desc,
    get,
    posexplode,
    transform,
)

from reelscope.functions.binding import bind
from reelscope.functions.text import keyword_terms, text_array, title_tags
from reelscope.operators.skew import LookupTable
from reelscope.operators.words import count_words

TOP_TAGS = 20
TOP_TERMS = 15


def frequency_order(word_col: str) -> list[Column]:
    """Return sort keys for descending frequency, breaking ties in code-point order."""
    return [desc("occurrences"), asc(word_col)]


def get_most_frequent(frequencies: DataFrame, word_col: str, limit: int) -> list[str]:
    """Collect the top ``limit`` words of a frequency table, most frequent first."""
    return [
        row[word_col]
        for row in frequencies.orderBy(*frequency_order(word_col))
        .limit(limit)
        .collect()
    ]


def count_tags(videos: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and ``video_count`` per tag, treating ``no_tag`` as a regular tag."""
    return count_words(videos, title_tags("title"), "tag").withColumnRenamed(
        "rows", "video_count"
    )


def term_counts(
    videos: DataFrame,
    stop_words: LookupTable,
    split: Callable[[str], Column] = keyword_terms,
) -> DataFrame:
    """Compute ``occurrences`` and ``video_count`` per title term, excluding stop words."""
    counts = count_words(videos, split("title"), "term").withColumnRenamed(
        "rows", "video_count"
    )
    return stop_words.join(counts, "term", "left_anti")


def top_tags(videos: DataFrame, limit: int = TOP_TAGS) -> list[str]:
    """Return the top ``limit`` tags, most frequent first."""
    return get_most_frequent(count_tags(videos), "tag", limit)


def get_top_terms(frequencies: DataFrame, limit: int = TOP_TERMS) -> list[str]:
    """Select the most frequent terms from ``term_counts`` as keywords, in code-point order."""
    return sorted(get_most_frequent(frequencies, "term", limit))


def tag_column_names(tags: Sequence[str]) -> list[str]:
    """Return a unique column name for each tag, avoiding the reserved name ``tag_num``.

    Spark column names are case-insensitive, so ``#Shorts`` would overwrite ``#shorts``. On a
    collision, the lower-ranked tag gets its rank as a suffix.
    """
    names, used_names = [], {"tag_num"}
    for rank, tag in enumerate(tags, start=1):
        name = f"tag_{tag}"
        while name.lower() in used_names:
            name += f"__{rank}"
        used_names.add(name.lower())
        names.append(name)
    return names


def keyword_column_names(keywords: Sequence[str]) -> list[str]:
    """Return the column name for each keyword."""
    return [f"keyword_{keyword}" for keyword in keywords]


def _map_vocabulary(
    words: Column, vocabulary: Sequence[str], func: Callable[[Column, Column], Column]
) -> Column:
    """Evaluate ``func(words, entry)`` for each vocabulary entry and return an integer array.

    Looping with ``transform`` keeps the generated code small enough to compile, unlike a
    separate expression per entry.
    """
    entries = text_array(vocabulary)
    results = bind(
        words,
        lambda bound_words: transform(entries, lambda entry: func(bound_words, entry)),
    )
    return results.cast("array<int>")


def with_tag_flags(videos: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Add ``tag_flags``, a 0/1 array indicating which of ``tags`` appear in the title."""
    return videos.withColumn(
        "tag_flags", _map_vocabulary(title_tags("title"), tags, array_contains)
    )


def with_term_counts(videos: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add ``term_counts``, an array with the number of times each keyword appears in the title."""

    def count_occurrences(words: Column, keyword: Column) -> Column:
        return array_size(words) - array_size(array_remove(words, keyword))

    counts = _map_vocabulary(keyword_terms("title"), keywords, count_occurrences)
    return videos.withColumn("term_counts", counts)


def widen(df: DataFrame, **array_columns: Sequence[str]) -> DataFrame:
    """Expand each named array column into one column per element, using the given names."""
    columns = []
    for column in df.columns:
        if column in array_columns:
            columns += [
                col(column)[i].alias(name)
                for i, name in enumerate(array_columns[column])
            ]
        else:
            columns.append(column)
    return df.select(*columns)


def columns_to_array(column_names: Sequence[str]) -> Column:
    """Pack the columns created by ``widen`` back into an integer array."""
    return array(*column_names).cast("array<int>")


def unpivot_nonzero(
    wide_df: DataFrame, words: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Unpivot the given columns to long format, keeping only positive values.

    Returns ``video_id``, ``word``, ``number``, ``column_name`` and ``value``.
    """
    exploded_df = wide_df.select(
        "video_id", posexplode(columns_to_array(column_names)).alias("at", "value")
    )
    return exploded_df.filter(col("value") > 0).select(
        "video_id",
        get(text_array(words), "at").alias("word"),
        (col("at") + 1).alias("number"),
        get(text_array(column_names), "at").alias("column_name"),
        "value",
    )
