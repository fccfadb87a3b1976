"""Test closed syncmer properties, fingerprints and positional matching."""

import random
import string
from itertools import pairwise

import numpy as np
import pytest

from reelscope.llm.syncmers import SyncmerSelector, with_jaccard_similarity
from reelscope.operators.small import create_small_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, add_conflicting_columns

K, S = SyncmerSelector.k, SyncmerSelector.s


def generate_random_string(seed, size):
    return "".join(random.Random(seed).choices(string.ascii_letters + "é中😂", k=size))


def anchors(spark, texts, selector=SyncmerSelector()):
    anchor_lists = column(selector.with_anchors(documents(spark, texts)), "anchors")
    return [
        {anchor["position"]: anchor["hash"] for anchor in row} for row in anchor_lists
    ]


def test_selects_kmers_with_minimum_smer_at_either_end(spark):
    """With s = 1, ``xyx`` is selected if and only if x ranks below y, revealing the hash order."""
    letters = "abcdefgh"
    pairs = [(x, y) for x in letters for y in letters if x != y]
    probes = anchors(spark, [x + y + x * 3 for x, y in pairs], SyncmerSelector(3, 1))
    rank = {
        y: sum(0 in selected for (_, b), selected in zip(pairs, probes) if b == y)
        for y in letters
    }
    assert sorted(rank.values()) == list(range(8))
    text = "".join(random.Random(2).choices(letters, k=500))
    kmers = {pos: text[pos : pos + 6] for pos in range(495)}
    expected = [
        pos
        for pos, kmer in kmers.items()
        if min(kmer, key=rank.get) in (kmer[0], kmer[-1])
    ]
    (selected,) = anchors(spark, [text], SyncmerSelector(6, 1))
    assert list(selected) == expected
    assert len(set(selected.values())) == len({kmers[pos] for pos in expected})


def test_anchors_are_context_independent_with_bounded_gaps(spark):
    passage = generate_random_string(1, 400)
    long_text = generate_random_string(2, 700_000)
    standalone, embedded = anchors(spark, [passage, long_text + passage + "tail"])
    shifted = {pos - len(long_text): anchor for pos, anchor in embedded.items()}
    assert standalone == {
        pos: anchor for pos, anchor in shifted.items() if 0 <= pos <= 400 - K
    }
    assert max(next_pos - pos for pos, next_pos in pairwise(embedded)) <= K - S
    assert len(embedded) / len(long_text) == pytest.approx(2 / (K - S + 1), rel=0.02)


def test_fingerprints_match_distinct_anchor_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "a" * 99, generate_random_string(3, 300) * 2]
    docs = add_conflicting_columns(documents(spark, texts), "fingerprint", "_result")
    fingerprints = SyncmerSelector().with_fingerprints(docs)
    actual = [
        np.frombuffer(packed, "<i8").tolist()
        for packed in column(fingerprints, "fingerprint")
    ]
    assert list(map(sorted, actual)) == [
        sorted(set(row.values())) for row in anchors(spark, texts)
    ]
    assert [len(hashes) for hashes in actual[:5]] == [0, 0, 1, 1, 1] and actual[
        4
    ] == actual[5]
    assert fingerprints.columns == docs.columns
    assert SyncmerSelector().with_fingerprints(docs.limit(0)).collect() == []


def test_jaccard_similarity_and_shared_passages(spark):
    a, b, c = (generate_random_string(seed, 2000) for seed in range(3))
    input_rows = [
        (0, a + b, c + c[:500] + a),
        (1, a, a),
        (2, a, b),
        (3, None, ""),
        (4, "x", None),
    ]
    pairs = create_small_frame(
        spark, input_rows, "doc_id long, text string, other string"
    )
    fingerprints = SyncmerSelector().with_fingerprints(pairs, "text", "other")
    similarities = column(
        with_jaccard_similarity(fingerprints, "fingerprint", "other_fingerprint"),
        "likeness",
    )
    assert similarities == column(fingerprints, "near_other")
    assert similarities == [pytest.approx(1 / 3, abs=0.04), 1, 0, 1, 0]

    (shifted_match,), (full_match,), *rest = column(
        SyncmerSelector().with_shared_passages(pairs, "text", "other"), "passages"
    )
    assert shifted_match == full_match | {"other_start": full_match["start"] + 2500}
    assert full_match["start"] < K - S and full_match["length"] > 2000 - 2 * (K - S)
    assert rest == [[], [], []]
