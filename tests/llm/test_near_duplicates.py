"""Test SuperMinHash and near-duplicate clustering against brute force on synthetic texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from reelscope.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from reelscope.llm.near_duplicates import NearDuplicateDetector
from reelscope.llm.superminhash import EMPTY, RANK_SHIFT, compute_signatures
from reelscope.operators import skew
from reelscope.operators.small import create_small_frame
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    compute_connected_components,
    add_conflicting_columns,
)


def compute_reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature from every rank of every element, without early stopping."""
    signature = np.full(num_slots, EMPTY)
    for element in elements:
        draws = mix64(
            element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        permutation = list(range(num_slots))
        for rank, (draw, fraction) in enumerate(
            zip(draws.tolist(), mix64(draws).tolist())
        ):
            swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidate = rank << RANK_SHIFT | fraction >> 64 - RANK_SHIFT
            signature[permutation[rank]] = min(signature[permutation[rank]], candidate)
    return signature


def test_early_stopping_preserves_signatures():
    sizes = np.array([0, 1, 2, 30, 600])
    elements = mix64(np.arange(1, sizes.sum() + 1, dtype=np.uint64))
    offsets = lengths_to_offsets(sizes)
    expected = [
        compute_reference_signature(part, 32)
        for part in np.split(elements, offsets[1:-1])
    ]
    assert (compute_signatures(elements, offsets, 32) == expected).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1, 60_001, dtype=np.uint64)).reshape(1000, 60)
    offsets = np.arange(1001) * 45
    left, right = (
        compute_signatures(s.ravel(), offsets, 128)
        for s in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_skewed_corpus():
    """Build a corpus in which a third of the texts are variants of a single text.

    The variants include chained edits and fall on both sides of the similarity threshold.
    """
    rng = random.Random(5)
    texts = [
        edited(rng, generate_text(0, 100), rng.choice([1, 1, 2, 3, 5]))
        for _ in range(40)
    ]
    for _ in range(30):
        texts.append(edited(rng, rng.choice(texts), rng.choice([0, 1, 2])))
    texts += [edited(rng, generate_text(1 + n // 2, 60), n % 3) for n in range(130)]
    texts += [
        *EDGE_CASE_TEXTS,
        "X",
        "two\x0bWORDS",
        "two words",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [generate_text(-1, 100_000), generate_text(-1, 100_000) + " and more"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block", "salted"), [(3, 85, 4, True), (5, 80, 256, False)]
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, block, salted
):
    if salted:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 10)
    texts = build_skewed_corpus()
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    roots = compute_connected_components(range(len(texts)), edges)
    detector = NearDuplicateDetector(width, percent / 100, block_documents=block)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]
    assert rows(detector.components(documents(spark, texts))) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    words = [f"w{n}" for n in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (3, ""),
        (4, None),
        (5, " ".join(words)),
    ]
    expected += [(7, below_threshold), (8, "one text"), (8, "another text")]
    input_rows = [*expected, (1, "a b"), (2, "A  B"), (2, "A  B"), (6, at_threshold)]
    docs = create_small_frame(spark, input_rows, "doc_id int, text string")
    docs = add_conflicting_columns(
        docs, "row", "kept", "digest", "pivot", "_salt", "a.b"
    )
    deduplicated = NearDuplicateDetector().drop_from(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated, "doc_id", "text") == rows(
        create_small_frame(spark, expected, "a int, b string")
    )
