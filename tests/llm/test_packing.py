"""Test sequence packing against a sequential round-robin reference on synthetic documents."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelscope.llm.packing import (
    DeficitRoundRobin,
    PackingSchedule,
    assemble_sequences,
    pack_mixture,
)
from reelscope.llm.tables import tokenizer_path
from reelscope.llm.tokenizer_file import TokenizerFile
from reelscope.operators.small import create_small_frame
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)

WINDOW, END, PAD = 64, 1, 0


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def create_tokenised_df(spark, doc_specs):
    """Create documents with globally unique token IDs from ``(doc_id, source, size)`` tuples."""
    token_ids = iter(range(2, 10**9))
    encoded_rows = [
        (*doc_key, size and np.fromiter(token_ids, "<u4", size).tobytes() or None)
        for *doc_key, size in doc_specs
    ]
    return create_small_frame(
        spark, encoded_rows, "doc_id long, source string, ids binary"
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(8)
    parts = [*"'  \n\x0b\u00a0sTÉßİΣ1.,!-\u0301中"]
    parts += ["'ll", "<|endoftext|>", "</w>", "Thing", "a" * 60]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    reference = Tokenizer.from_file(tokenizer_path(name))
    actual = column(
        TokenizerFile(tokenizer_path(name)).encode(documents(spark, texts)), "ids"
    )
    for text, ids in zip(texts, actual, strict=True):
        assert (
            unpack_token_ids(ids)
            == reference.encode(text or "", add_special_tokens=False).ids
        ), text


def test_round_robin_random_access_matches_sequential_run():
    quanta = [7, 1, 300, 22]
    deficits = [0] * 4
    served = [0] * 4
    for window in range(200):
        remaining, expected = WINDOW, []
        for queue, quantum in enumerate(quanta):
            allocated, deficits[queue] = divmod(
                deficits[queue] + remaining * quantum, sum(quanta[queue:])
            )
            expected.append((served[queue], WINDOW - remaining, allocated))
            served[queue], remaining = served[queue] + allocated, remaining - allocated
        assert (
            remaining == 0
            and list(DeficitRoundRobin(quanta).turns(window * WINDOW, WINDOW))
            == expected
        )


@pytest.mark.parametrize("seed", range(20))
def test_schedule_assigns_each_token_a_unique_position(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 5, 300, 2000]) for _ in range(5)]
    schedule = PackingSchedule(sizes, rng.choices([0, 1e-4, 1, 1, 9], k=5), WINDOW)
    positions = []
    for queue, size in enumerate(sizes):
        ends = np.array([size // 3, size])
        for segments in schedule.cut(queue, np.array([0, ends[0]]), ends):
            for _, _, length, window, offset in segments.T:
                assert 0 < length <= WINDOW - offset
                positions += range(
                    window * WINDOW + offset, window * WINDOW + offset + length
                )
    assert sorted(positions) == list(range(sum(sizes)))


def test_small_source_in_large_corpus_is_scheduled_without_scanning_all_windows():
    sizes = [10**13, 10**4]
    segments = np.hstack(
        [*PackingSchedule(sizes, sizes, 2048).cut(1, np.array([0]), np.array([10**4]))]
    )
    assert segments[2].sum() == 10**4 and segments[3].max() > 0.9 * 10**13 / 2048


def test_windows_match_mixture_weights_until_a_source_is_exhausted(spark):
    doc_specs = [(i, "abc"[i % 3], 20 + i) for i in range(60)]
    segments = pack_mixture(
        create_tokenised_df(spark, doc_specs),
        WINDOW,
        END,
        {"a": 0.7, "b": 0.3, "unseen": 1},
    )
    token_counts = Counter()
    for window, source, length in rows(segments, "sequence_id", "source", "length"):
        token_counts[window, source] += length
    last_window = {
        source: max(window for window, name in token_counts if name == source)
        for source in "ab"
    }
    for window in range(last_window["a"]):
        assert (
            token_counts[window, "a"] in (44, 45)
            and token_counts[window, "a"] + token_counts[window, "b"] == WINDOW
        )
    assert (
        min(window for window, name in token_counts if name == "c") >= last_window["b"]
    )


def test_tokens_are_packed_once_in_order_regardless_of_partitioning(spark):
    doc_specs = [(i, "hot" if i % 2 else f"s{i % 10}", i % 40) for i in range(100)]
    doc_specs += [(None, "hot", 3), (200, None, 5000), (202, "", None)]
    doc_specs += [(201, "hot", 8), (201, "hot", 9)]
    docs = add_conflicting_columns(
        create_tokenised_df(spark, doc_specs), "row", "size", "queue", "offset"
    )
    segments = pack_mixture(docs, WINDOW, END, max_queues=3)
    assert rows(segments) == rows(
        pack_mixture(docs.repartition(5), WINDOW, END, max_queues=3)
    )

    reconstructed = {}
    for *doc_key, start, ids in rows(segments, "doc_id", "doc_tokens", "start", "ids"):
        assert start == len(reconstructed.setdefault(tuple(doc_key), []))
        reconstructed[tuple(doc_key)] += unpack_token_ids(ids)
    originals = [
        (doc_id, [*unpack_token_ids(ids or b""), END])
        for doc_id, ids in rows(docs, "doc_id", "ids")
    ]
    assert reconstructed == {(doc_id, len(ids)): ids for doc_id, ids in originals}

    sequences = rows(assemble_sequences(segments, WINDOW, PAD), "sequence_id", "ids")
    packed_tokens = [token for _, ids in sequences for token in unpack_token_ids(ids)]
    expected_tokens = [token for _, ids in originals for token in ids]
    assert Counter(packed_tokens[: len(expected_tokens)]) == Counter(expected_tokens)
    assert packed_tokens[len(expected_tokens) :] == [PAD] * (
        -len(expected_tokens) % WINDOW
    )
