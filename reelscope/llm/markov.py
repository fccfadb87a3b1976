"""Character Markov models, built by distributed n-gram counting into a table sized by alphabet."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.frames import map_partitions, iter_slices


def ngram_indices(
    symbols: np.ndarray, offsets: np.ndarray, alphabet_size: int, order: int
) -> np.ndarray:
    """Return the flat index of each (``order`` + 1)-gram, left-padding rows with symbol 0."""
    lagged = symbols.astype(np.int32)
    indices = lagged.copy()
    row_starts = offsets[offsets < len(symbols)]
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[row_starts] = 0
        indices += lagged * alphabet_size**lag
    return indices


def count_ngrams(
    df: DataFrame, extract_ngrams: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Count the flat indices returned by ``extract_ngrams``, pre-aggregating per partition."""

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(math.prod(shape), np.int64)
        for batch in batches:
            for columns in iter_slices(batch.columns):
                np.add.at(counts, extract_ngrams(*columns), 1)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(df, count_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(shape)
    table.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return table


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's probability given its context, using Witten-Bell interpolation."""
    lower_order = smoothed(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    n_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )
