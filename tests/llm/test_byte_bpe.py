"""Test byte-level BPE against the regex and tiktoken libraries on synthetic text."""

import base64
import hashlib
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from reelscope.llm.byte_bpe import ByteBpe, decode_token_range
from reelscope.llm.pretokenizer import Pretokenizer
from reelscope.llm.queries import token_round_trip
from reelscope.llm.tables import tokenizer_path
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"''  \n\t\u00a0\x1c\x85stmdlvreS1½é中!\u0301😂"]
FRAGMENTS += ["'ll", "'ve", "a" * 40, "-" * 40]
SINGLE_BYTES = {bytes([value]): value for value in range(256)}


def generate_random_strings(count):
    rng = random.Random(6)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(count)]


def test_pretokenizer_matches_reference_regex():
    texts = generate_random_strings(20_000)
    pieces, offsets = Pretokenizer().split(pa.array(texts))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert pieces[start:end] == regex.findall(PRETOKENIZER_PATTERN, text)


def test_token_ids_match_tiktoken_and_round_trip(spark, tmp_path):
    lines = Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    unicode_sample = "".join(
        chr(p) for p in range(0, sys.maxunicode, 23) if not 0xD800 <= p < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(2000),
        unicode_sample,
        generate_text(1, 200_000),
        "ab" * 5000,
        " " * 999 + "x",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, (_, *actual) in zip(
        texts, rows(token_round_trip(spark, str(tmp_path))), strict=True
    ):
        ids = np.array(reference.encode_ordinary(text or ""), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        ]
        assert actual == [len(ids), *digests], text


def test_ties_merge_leftmost_and_offsets_mark_token_starts(spark):
    bpe = ByteBpe(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    docs = add_conflicting_columns(
        documents(spark, ["aaa!xyz é", None]), "ids", "offsets", "decoded"
    )
    encoded = bpe.encode(docs)
    ids = [np.frombuffer(packed, "<u4").tolist() for packed in column(encoded, "ids")]
    assert ids == [[256, *b"a!", 257, *" é".encode()], []]
    assert column(encoded, "offsets") == [[0, 2, 3, 4, 7, 8, 9], []]
    assert column(bpe.decode(encoded), "decoded") == ["aaa!xyz é".encode(), b""]
    tail = encoded.withColumn(
        "tail", decode_token_range("text", "offsets", lit(3), lit(7))
    )
    assert column(tail, "tail") == ["xyz é".encode(), b""]


def test_decode_raises_on_unknown_token_id(spark):
    bpe = ByteBpe(SINGLE_BYTES | {b"aa": 300})
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(
            spark.range(1).withColumn("ids", lit(np.uint32(299).tobytes()))
        ).collect()
