"""The label, predictors and train/test split shared by all models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, conv, md5, substring, when

from reelscope.cleaning.videos import read_clean_videos
from reelscope.features.derived import with_derived_features
from reelscope.features.encoding import encode_labels, fit_labels
from reelscope.operators.lineage import materialize

LABEL = "views"
# Exclude the rates and engagement segment to avoid target leakage: they are derived from the label.
PREDICTORS = ("likes", "comments_count", "avg_sentiment", "time_period_enc", "tag_num")

BUCKETS = 100
TEST_BUCKETS = 20
_ROWS_FOR_ONE_PARTITION = 200


def bucket() -> Column:
    """Hash ``video_id`` into a bucket from 0 to 99, so that splits are deterministic."""
    return conv(substring(md5("video_id"), 1, 8), 16, 10).cast("bigint") % BUCKETS


def repartition_deterministically(
    df: DataFrame, row_count: int, num_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort by ``video_id``, as MLlib sampling depends on partition and row order.

    The default partition count grows with the square root of ``row_count``: 8 for ten thousand
    rows and about 7,000 for ten billion. It is independent of cluster size.
    """
    num_partitions = (
        num_partitions or math.isqrt(row_count // _ROWS_FOR_ONE_PARTITION) + 1
    )
    return df.repartition(num_partitions, "video_id").sortWithinPartitions("video_id")


@dataclass(frozen=True)
class Dataset:
    """Rows of ``video_id``, ``split``, label and predictors, plus period labels in encoded order."""

    rows: DataFrame
    periods: list[str]

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.filter(col("split") == "test")


def _select_raw_features(videos: DataFrame) -> DataFrame:
    source_columns = [name.removesuffix("_enc") for name in PREDICTORS]
    return with_derived_features(videos).select("video_id", LABEL, *source_columns)


def _encode_features(df: DataFrame, periods: Sequence[str]) -> DataFrame:
    return encode_labels(df, {"time_period": periods}).select(
        "video_id", LABEL, *PREDICTORS
    )


def build_predictor_rows(videos: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Build the label and predictors for new clean videos using a fitted period encoding."""
    return _encode_features(_select_raw_features(videos), periods)


def build_dataset(videos: DataFrame, test_buckets: int = TEST_BUCKETS) -> Dataset:
    """Encode and split clean videos. The rows are materialized because every fit rereads them."""
    features = materialize(_select_raw_features(videos))
    periods = fit_labels(features, ["time_period"])["time_period"]
    split = when(bucket() < test_buckets, "test").otherwise("train").alias("split")
    return Dataset(
        _encode_features(features, periods).select(
            "video_id", split, LABEL, *PREDICTORS
        ),
        periods,
    )


def read_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Build the dataset from the clean videos in ``data_dir``."""
    return build_dataset(read_clean_videos(spark, data_dir))
