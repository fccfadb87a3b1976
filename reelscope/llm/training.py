"""Deterministic, size-limited document sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from reelscope.llm.frames import text_of


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the one-third evaluation split. False for null ids."""
    return (crc32(col(id_col).cast("string")) % 3).eqNullSafe(1)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return training-split ``doc_id`` and 0/1 ``label``, dropping null and conflicting labels."""
    valid_df = labels.filter(~is_held_out() & col(label_col).isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("top")
    )
    return label_range_df.filter(col("label") == col("top")).select("doc_id", "label")


def sample_values(
    docs: DataFrame, value_col: str, ids_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct rows of ``ids_df`` by ``doc_id`` hash and join ``value_col``.

    Only the sampled rows are broadcast, and only their values are shuffled. If several documents
    share an id, the minimum value is used. Null ids are dropped.
    """
    sampled_ids_df = (
        ids_df.distinct().orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    joined_df = docs.select("doc_id", value_col).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    return joined_df.groupBy(*ids_df.columns).agg(F.min(value_col).alias(value_col))


def sample_texts(docs: DataFrame, ids_df: DataFrame, limit: int) -> DataFrame:
    """Sample the ``text`` column with ``sample_values``, replacing nulls with empty strings."""
    return sample_values(docs, "text", ids_df, limit).withColumn(
        "text", text_of("text")
    )
