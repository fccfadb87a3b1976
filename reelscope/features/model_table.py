"""Fit and apply the model table's features, and build its column catalog."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.cleaning.videos import read_clean_videos
from reelscope.features import encoding, vocabulary
from reelscope.features.derived import (
    SCALED_COLUMNS,
    read_stop_words,
    with_derived_features,
)
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable
from reelscope.operators.small import create_small_frame
from reelscope.session import run_concurrently
from reelscope.sources.formats import publish, read_parquet

ENCODED_COLUMNS = ("time_period", "duration_segment")

# Maps each column to its feature group, in output order. The two array columns are stored as
# one column per element.
MODEL_COLUMNS = {
    "video_id": "identifier",
    "title": "identifier",
    "channel": "identifier",
    "views": "scaled",
    "likes": "scaled",
    "comments_count": "scaled",
    "avg_sentiment": "sentiment",
    "time_period_enc": "encoded",
    "tag_num": "scaled",
    "tag_flags": "tag",
    "term_counts": "keyword",
    "like_rate": "scaled",
    "comment_rate": "scaled",
    "duration_segment_enc": "encoded",
}

_STATE_SCHEMA = (
    "labels map<string, array<string>>, ranges map<string, array<double>>, "
    "tags array<string>, keywords array<string>"
)
_CATALOG_SCHEMA = (
    "column_name string, column_no int, feature_group string, source_word string, "
    "labels array<string>, min_value double, max_value double, non_null_count bigint"
)


@dataclass(frozen=True)
class FittedFeatures:
    """Feature state fitted on the training videos. Its size is independent of the row count."""

    labels: dict[str, list[str]]
    ranges: dict[str, encoding.Range]
    tags: list[str]
    keywords: list[str]

    @classmethod
    def fit(
        cls,
        videos: DataFrame,
        stop_words: LookupTable,
        tag_limit: int = vocabulary.TOP_TAGS,
        keyword_limit: int = vocabulary.TOP_TERMS,
    ) -> FittedFeatures:
        """Fit the features on clean videos.

        The input is read three times, so pass a table scan or a materialized DataFrame.
        """
        term_counts = vocabulary.term_counts(videos, stop_words)
        (labels, ranges), tags, keywords = run_concurrently(
            videos.sparkSession,
            lambda: encoding.fit_labels_and_ranges(
                with_derived_features(videos), ENCODED_COLUMNS, SCALED_COLUMNS
            ),
            lambda: vocabulary.top_tags(videos, tag_limit),
            lambda: vocabulary.get_top_terms(term_counts, keyword_limit),
        )
        return cls(labels, ranges, tags, keywords)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state as a single-row table."""
        publish(create_small_frame(spark, [astuple(self)], _STATE_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedFeatures:
        """Load the fitted state written by ``save``."""
        labels, ranges, tags, keywords = read_parquet(
            spark, path, _STATE_SCHEMA
        ).first()
        return cls(
            labels,
            {name: tuple(bounds) for name, bounds in ranges.items()},
            tags,
            keywords,
        )

    @property
    def tag_columns(self) -> list[str]:
        """Tag column names, in rank order."""
        return vocabulary.tag_column_names(self.tags)

    @property
    def keyword_columns(self) -> list[str]:
        """Keyword column names, in code-point order."""
        return vocabulary.keyword_column_names(self.keywords)

    def transform(self, videos: DataFrame) -> DataFrame:
        """Compute the model columns for each video, omitting ``avg_sentiment`` for unscored input."""
        df = encoding.encode_labels(with_derived_features(videos), self.labels)
        df = encoding.scale(df, self.ranges)
        df = vocabulary.with_tag_flags(df, self.tags)
        df = vocabulary.with_term_counts(df, self.keywords)
        return df.select(*[name for name in MODEL_COLUMNS if name in df.columns])

    def widen(self, df: DataFrame) -> DataFrame:
        """Expand the output of ``transform`` to one column per tag and keyword."""
        return vocabulary.widen(
            df, tag_flags=self.tag_columns, term_counts=self.keyword_columns
        )

    def narrow(self, wide_df: DataFrame) -> DataFrame:
        """Pack the columns from ``widen`` back into arrays, giving a data-independent schema."""
        array_columns = {
            "tag_flags": self.tag_columns,
            "term_counts": self.keyword_columns,
        }
        names = [
            name
            for name in MODEL_COLUMNS
            if name in array_columns or name in wide_df.columns
        ]
        columns = [
            (
                vocabulary.columns_to_array(array_columns[name])
                if name in array_columns
                else name
            )
            for name in names
        ]
        return wide_df.select(*columns).toDF(*names)

    def catalog(self, wide_df: DataFrame) -> DataFrame:
        """Return one row per column of the wide table, with its metadata and non-null count."""
        sources = {name: ("tag", tag) for name, tag in zip(self.tag_columns, self.tags)}
        for name, keyword in zip(self.keyword_columns, self.keywords):
            sources[name] = ("keyword", keyword)
        labels = {f"{name}_enc": fitted or None for name, fitted in self.labels.items()}
        non_null_counts = wide_df.agg(*map(F.count, wide_df.columns)).first()
        catalog_rows = []
        for column_no, (name, count) in enumerate(
            zip(wide_df.columns, non_null_counts), start=1
        ):
            group, word = sources.get(name) or (MODEL_COLUMNS[name], None)
            min_value, max_value = self.ranges.get(name, (None, None))
            catalog_rows.append(
                (
                    name,
                    column_no,
                    group,
                    word,
                    labels.get(name),
                    min_value,
                    max_value,
                    count,
                )
            )
        return create_small_frame(wide_df.sparkSession, catalog_rows, _CATALOG_SCHEMA)


def fit_transform(
    videos: DataFrame, stop_words: LookupTable
) -> tuple[FittedFeatures, DataFrame]:
    """Fit on clean videos and transform them, materializing the input to avoid recomputation."""
    videos = materialize(videos.drop("comments"))
    fitted = FittedFeatures.fit(videos, stop_words)
    return fitted, fitted.transform(videos)


def read_model_table(
    spark: SparkSession, data_dir: str
) -> tuple[FittedFeatures, DataFrame]:
    """Run ``fit_transform`` on the clean videos in ``data_dir``."""
    return fit_transform(
        read_clean_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )
