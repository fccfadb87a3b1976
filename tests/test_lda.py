"""Compare batched LDA inference with MLlib's per-document implementation."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector, vector_to_array

from reelscope.models import lda
from reelscope.models.dataset import repartition_deterministically
from reelscope.operators.small import create_small_frame

VOCAB_SIZE = 60


@pytest.mark.parametrize(
    ("lengths", "partitions"),
    [([0, 1, 3, 5, 8, 9, 20, VOCAB_SIZE] * 30, 3), ([0, 2], 4)],
)
def test_topics_match_mllib_with_same_seed(
    spark, configure, monkeypatch, lengths, partitions
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(lda, "_BLOCK_CELLS", 150)
    rng = np.random.default_rng(3)
    term_masks = [rng.permutation(VOCAB_SIZE) < length for length in lengths]
    records = [
        (str(i), np.flatnonzero(mask), mask * 1.0) for i, mask in enumerate(term_masks)
    ]
    df = create_small_frame(
        spark, records, "video_id string, ids array<int>, flags array<double>"
    )
    documents_df = repartition_deterministically(df, len(records), partitions)
    documents_df = documents_df.withColumn(
        "features", array_to_vector(documents_df["flags"])
    )
    params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "optimizeDocConcentration": False,
    }
    mllib_model = LDA(k=3, maxIter=10, seed=7, **params).fit(documents_df)

    weights = lda.fit_topics(documents_df, 3, VOCAB_SIZE, 10, 7)
    np.testing.assert_allclose(
        weights, mllib_model.topicsMatrix().toArray().T, rtol=1e-6
    )
    scored_df = mllib_model.transform(documents_df)
    distribution_cols = lda.topic_distribution(spark, weights), vector_to_array(
        scored_df["topicDistribution"]
    )
    np.testing.assert_allclose(
        *zip(*scored_df.select(*distribution_cols).collect()), rtol=1e-6
    )
