"""Test the shared array helpers against plain Python."""

import numpy as np
import pytest

from reelscope.llm.arrays import hash_spans


@pytest.mark.parametrize("kind", [np.uint8, np.uint32])
def test_span_hashes_match_iff_values_are_equal(kind):
    """Use low-cardinality values so that many spans differ only in order or in their zeros."""
    values = np.random.default_rng(0).choice([0, 0, 1, 255], 2000).astype(kind)
    spans = [
        (start, end)
        for start in range(2000)
        for end in range(start + 1, min(start + 34, 2001))
    ]
    hashes = hash_spans(values, *np.array(spans).T).tolist()
    contents = [values[start:end].tobytes() for start, end in spans]
    assert len(set(zip(contents, hashes))) == len(set(contents)) == len(set(hashes))


def test_hash_spans_handles_empty_input():
    assert len(hash_spans(np.empty(0, np.uint8), *np.empty((2, 0), np.int64))) == 0
