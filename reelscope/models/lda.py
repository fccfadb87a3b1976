"""Latent Dirichlet allocation over sets of words, using online variational Bayes.

MLlib runs inference one document at a time, so overhead dominates for short documents. Here each
task vectorizes inference over thousands of documents, and Spark aggregates the expected counts by
word. The updates and random sampling match MLlib's online ``LDA``, so the same seed produces the
same topics in both.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelscope.operators.lineage import cached

LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3

# Approximate size of an inference block (words times topics), regardless of partition size.
_BLOCK_CELLS = 1 << 19
_GAMMA_SHAPE = 100.0
# A fitted MLlib model initializes every document from this seed, regardless of the training seed.
_INFERENCE_SEED = 1421925485
_EPSILON = 1e-100
_DIGAMMA_SERIES = (1 / 12, -691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_topics(
    documents: DataFrame, count: int, words: int, num_passes: int, seed: int
) -> np.ndarray:
    """Fit topic-word weights of shape ``(count, words)`` from each row's distinct word ``ids``.

    Each pass samples the documents with replacement at a fraction of 1. The sample depends on the
    input's partitioning and row order.
    """
    spark = documents.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    weights = _sample_initial_weights(spark, [rng.nextLong()], count * words).reshape(
        count, words
    )
    position_columns = spark_partition_id().alias(
        "partition"
    ), monotonically_increasing_id().alias("row")
    with cached(documents.select("ids", *position_columns)) as corpus:
        num_partitions, iteration = (
            corpus.agg(F.max("partition")).first()[0] or 0
        ) + 1, 0
        for _ in range(num_passes):
            sampled = corpus.sample(
                withReplacement=True, fraction=1.0, seed=rng.nextLong()
            )
            if sampled.isEmpty():
                continue
            base_seed, iteration = rng.nextLong(), iteration + 1
            initial_gammas = _sample_initial_weights(
                spark, range(base_seed, base_seed + num_partitions), count
            )
            counts = _expected_counts(
                sampled, _exp_dirichlet_expectation(weights), initial_gammas
            )
            if counts.any():
                learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
                weights = (1 - learning_rate) * weights + learning_rate * (
                    counts + 1 / count
                )
    return weights


def topic_distribution(spark: SparkSession, weights: np.ndarray) -> Column:
    """Infer each row's topic distribution from its word ``ids``. Empty documents get all zeros."""
    num_topics = len(weights)
    exp_elog_beta = _exp_dirichlet_expectation(weights)
    (initial_gamma,) = _sample_initial_weights(spark, [_INFERENCE_SEED], num_topics)

    def infer_distributions(ids: pa.Array) -> pa.Array:
        distributions = np.zeros((len(ids), num_topics))
        for doc_indices, _, block in _batch_by_length(ids, exp_elog_beta):
            gamma = _infer_topic_weights(block, initial_gamma)
            distributions[doc_indices] = (gamma / gamma.sum(axis=0)).T
        offsets = np.arange(0, distributions.size + 1, num_topics, np.int32)
        return pa.ListArray.from_arrays(offsets, distributions.ravel())

    # Mark the UDF nondeterministic, or Spark may rerun inference for each reference to the result.
    return arrow_udf(infer_distributions, "array<double>").asNondeterministic()("ids")


def _sample_initial_weights(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample ``size`` gamma-distributed weights near 1 per seed, using Spark's bundled RNGs."""
    jvm = spark._jvm
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    rand_basis = jvm.breeze.stats.distributions.RandBasis
    gamma_dist = jvm.breeze.stats.distributions.Gamma
    # Pass the seed as two ints: Py4J sends a small seed as 32 bits, which gives a different sequence.
    seed_array = spark.sparkContext._gateway.new_array(jvm.int, 2)
    weights = []
    for seed in seeds:
        seed_array[0], seed_array[1] = struct.unpack(
            ">ii", struct.pack(">Q", seed % 2**64)
        )
        samples = gamma_dist(
            _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, rand_basis(mersenne_twister(seed_array))
        ).sample(size)
        weights.append(samples.mkString(" ").split())
    return np.array(weights, float)


def _expected_counts(
    documents: DataFrame, exp_elog_beta: np.ndarray, initial_gammas: np.ndarray
) -> np.ndarray:
    """Compute the expected topic-word counts for the sampled documents (the E-step)."""
    topic_columns = [f"topic_{i}" for i in range(len(exp_elog_beta))]

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(exp_elog_beta.shape)
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["row"], return_index=True, return_counts=True
            )
            initial_gamma = initial_gammas[batch["partition"][0].as_py()]
            for doc_indices, ids, block in _batch_by_length(
                batch["ids"].take(first_indices), exp_elog_beta
            ):
                block *= _exp_digamma(_infer_topic_weights(block, initial_gamma))[
                    :, None
                ]
                block *= sample_counts[doc_indices] / (block.sum(axis=0) + _EPSILON)
                for topic_totals, word_counts in zip(totals, block):
                    topic_totals += np.bincount(
                        ids.ravel(), word_counts.ravel(), len(topic_totals)
                    )
        observed_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [observed_ids, *totals[:, observed_ids]], ["word", *topic_columns]
        )

    partial_counts = documents.mapInArrow(
        compute_partition_counts,
        ", ".join(["word long", *(f"{t} double" for t in topic_columns)]),
    )
    sums = (
        partial_counts.groupBy("word")
        .agg(*(F.sum(topic).alias(topic) for topic in topic_columns))
        .toArrow()
    )
    counts = np.zeros(exp_elog_beta.shape)
    counts[:, sums["word"].to_numpy()] = [
        sums[topic].to_numpy() for topic in topic_columns
    ]
    return counts


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log beta])``, the geometric mean of each word's probability in each topic."""
    return _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True))


def _batch_by_length(
    documents: pa.Array, exp_elog_beta: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, word ids and ``exp_elog_beta`` blocks for documents of similar length.

    Blocks have shape (topics, words, documents) and are zero-padded. Empty documents are skipped.
    """
    lengths = documents.value_lengths().fill_null(0).to_numpy()
    flat_ids = documents.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    non_empty = np.flatnonzero(lengths)
    length_buckets = np.ceil(np.log2(np.maximum(lengths[non_empty], 8)))
    for bucket_docs in (
        non_empty[length_buckets == bucket] for bucket in np.unique(length_buckets)
    ):
        positions = np.arange(lengths[bucket_docs].max())[:, None]
        batch_size = max(_BLOCK_CELLS // (len(positions) * len(exp_elog_beta)), 1)
        for doc_indices in np.split(
            bucket_docs, range(batch_size, len(bucket_docs), batch_size)
        ):
            ids = flat_ids.take(offsets[doc_indices] + positions, mode="clip")
            yield doc_indices, ids, exp_elog_beta.take(ids, axis=1) * (
                positions < lengths[doc_indices]
            )


def _infer_topic_weights(block: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Infer the topic weights (gamma) of each document in a block, iterating until convergence."""
    num_topics, _, num_docs = block.shape
    result = np.empty((num_topics, num_docs))
    gamma = np.repeat(start[:, None], num_docs, axis=1)
    doc_indices = np.arange(num_docs)
    active = np.ones(num_docs, bool)
    while len(doc_indices):
        exp_elog_theta = _exp_digamma(gamma)
        inv_phi_norm = 1 / (np.einsum("twd,td->wd", block, exp_elog_theta) + _EPSILON)
        prev_gamma = gamma
        gamma = (
            exp_elog_theta * np.einsum("twd,wd->td", block, inv_phi_norm)
            + 1 / num_topics
        )
        converged = np.flatnonzero(
            active & ~(abs(gamma - prev_gamma).sum(axis=0) > TOLERANCE * num_topics)
        )
        result[:, doc_indices[converged]], active[converged] = (
            gamma[:, converged],
            False,
        )
        # Dropping documents copies the block, so wait until enough have converged to justify it.
        if np.count_nonzero(active) < 0.75 * len(doc_indices):
            block = block.compress(active, axis=2)
            gamma = gamma.compress(active, axis=1)
            doc_indices = doc_indices[active]
            active = active[active]
    return result


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` from the asymptotic series at ``x + 6`` and six recurrence steps."""
    shifted, pair_product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    correction = _DIGAMMA_SERIES[0] * inverse_squared
    for coefficient in _DIGAMMA_SERIES[1:]:
        correction += coefficient
        correction *= inverse_squared
    correction += inverse * 0.5
    correction += (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    return shifted * np.exp(-correction)
