"""Topic modelling of title hashtags and terms with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    transform,
    unwrap_udt,
)

from reelscope.analysis.distributions import summarize_views
from reelscope.features.vocabulary import get_most_frequent
from reelscope.functions.text import hashtags, terms, text_array
from reelscope.models.dataset import repartition_deterministically
from reelscope.models.lda import fit_topics, topic_distribution
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable
from reelscope.operators.words import count_words, remove_words

NUM_TOPICS = 8
VOCABULARY_SIZE = 20_000
NUM_PASSES = 20
TOP_WORDS = 10


class Topics(NamedTuple):
    """The top words per topic, and the videos with their dominant ``topic`` and its share."""

    words: list[list[str]]
    videos: DataFrame


def fit_title_topics(
    videos: DataFrame,
    stop_words: LookupTable,
    count: int = NUM_TOPICS,
    vocab_size: int = VOCABULARY_SIZE,
    seed: int = 42,
) -> Topics:
    """Fit ``count`` topics, numbered from 0, drawing from all titles in every pass.

    To bound the model size, the vocabulary is limited to the ``vocab_size`` most frequent words
    found in at least two titles. Hashtags are lowercased. A title with no in-vocabulary words
    gets a null topic.
    """
    tags = transform(hashtags("title"), lambda tag: concat(lit("#"), lower(tag)))
    video_columns = ["video_id", "views", "avg_sentiment"]
    titles = videos.select(*video_columns, concat(tags, terms("title")).alias("words"))
    titles = materialize(remove_words(titles, "video_id", "words", stop_words))
    word_counts = count_words(titles, col("words"), "word").filter(col("rows") > 1)
    vocabulary = get_most_frequent(word_counts, "word", vocab_size)
    top_words = []
    shares = lit(None).cast("array<double>")
    if vocabulary:
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "words", "features", binary=True
        )
        titles = vectorizer.transform(
            repartition_deterministically(titles, titles.count())
        )
        titles = titles.withColumn("ids", unwrap_udt("features")["indices"])
        weights = fit_topics(titles, count, len(vocabulary), NUM_PASSES, seed)
        ranked_indices = np.argsort(-weights, axis=1, kind="stable")
        top_words = [
            [vocabulary[i] for i in indices[:TOP_WORDS]] for indices in ranked_indices
        ]
        shares = topic_distribution(videos.sparkSession, weights)
    max_share = nullif(array_max("shares"), lit(0.0))
    topic = (array_position("shares", max_share) - 1).cast("int").alias("topic")
    assigned_df = titles.withColumn("shares", shares).select(
        *video_columns, topic, max_share.alias("topic_share")
    )
    return Topics(top_words, assigned_df)


def compare_topics(topics: Topics) -> DataFrame:
    """Return top words, video count, views and sentiment per topic, including the null topic."""
    top_words = array(*map(text_array, topics.words)).cast("array<array<string>>")
    summary = summarize_views(topics.videos, ["topic"]).drop("total_views")
    return summary.select(
        "topic", get(top_words, "topic").alias("top_words"), *summary.columns[1:]
    )
