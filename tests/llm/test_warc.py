"""Test WARC round trips using synthetic pages and hand-written archives."""

import base64
import gzip
import hashlib
import io
import os
import tracemalloc
from collections import defaultdict

import pytest

from reelscope.llm import warc
from reelscope.operators import skew
from reelscope.operators.small import create_small_frame
from tests.compare import rows
from tests.llm.corpus import generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <{record_id}>\r\nNote: two\r\n lines\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 2)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [
        (None, "hot"),
        (1, None),
        (2, ""),
        (3, warc_like_html),
        (3, warc_like_html),
        (4, warc_like_html),
    ]
    htmls += [(page_id, "hot") for page_id in range(10, 40)]
    input_rows = [
        (page_id, "http://a/é b\r\nX: y" if page_id == 3 else None, html)
        for page_id, html in htmls[::-1]
    ]
    pages = add_conflicting_columns(
        create_small_frame(spark, input_rows, PAGE_SCHEMA), "payload", "key", "shared"
    )
    index = warc.index_records(warc.read_chunks(warc.write_warc(pages, str(tmp_path))))
    canonical_ids = {b"": 1, warc_like_html.encode(): 3, b"hot": 10}
    expected = []
    for page_id, html in htmls:
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append((page_id, *type_and_ref, len(payload), digest(payload), True))
    columns = ["record_type", "refers_to", "payload_bytes", "payload_digest", "intact"]
    assert rows(index, "page_id", *columns) == expected
    assert set(rows(index, "url")) == {
        ("about:blank",),
        ("http://a/%C3%A9%20b%0D%0AX:%20y",),
    }


def test_chunks_reassemble_into_payloads_with_running_digests(spark, tmp_path):
    htmls = ["tiny", "tiny", "x" * 8192, generate_text(1, 100_000)]
    pages = create_small_frame(
        spark, zip(range(4), "abcd", htmls), PAGE_SCHEMA
    ).coalesce(1)
    segments = warc.write_warc(
        pages, tmp_path.as_uri(), min_revisit_bytes=5, segment_bytes=400
    )
    assert segments.count() > 1
    payloads = defaultdict(bytes)
    chunks = warc.read_chunks(segments, 4096).drop("headers")
    for record_id, chunk_index, is_last, data, size, running_digest in rows(chunks):
        assert chunk_index * 4096 == len(payloads[record_id]) and (
            is_last or len(data) == 4096
        )
        payloads[record_id] += data
        assert (size, running_digest) == (
            len(payloads[record_id]),
            digest(payloads[record_id]),
        )
    assert sorted(payloads.values()) == sorted(html.encode() for html in htmls)
    (archive,) = tmp_path.rglob("*.warc.gz")
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 4
    )


@pytest.mark.parametrize(
    "spelled", [os.path.relpath, "file:{}".format], ids=["relative", "file"]
)
def test_archives_and_segments_resolve_to_same_output_directory(
    spark, tmp_path, spelled
):
    output_dir = tmp_path / "caf\u00e9 100%20"
    segments = warc.write_warc(
        create_small_frame(spark, [(1, "a", "body")], PAGE_SCHEMA), spelled(output_dir)
    )
    assert rows(warc.read_chunks(segments), "data") == [(b"body",)]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "archives",
        "segments",
    ]


def test_hadoop_schemes_for_s3_are_translated():
    assert warc.to_arrow_uri("s3a://bucket/s3n://key") == "s3://bucket/s3n://key"
    assert warc.to_arrow_uri("hdfs://host/folder") == "hdfs://host/folder"


def test_reads_third_party_archives_and_raises_on_truncation(spark, tmp_path):
    (tmp_path / "a b.warc").write_bytes(record("a", b"\r\n\x00") + record("b", b""))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(record("c", b"HTTP/1.1\r\n\r\nbody"))
    )
    chunks = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    expected = [("<a>", b"\r\n\x00"), ("<b>", b""), ("<c>", b"HTTP/1.1\r\n\r\nbody")]
    assert (
        rows(chunks.filter("headers.note = 'two lines'"), "record_id", "data")
        == expected
    )
    (tmp_path / "cut.warc").write_bytes(record("d", b"0123456789")[:-8])
    with pytest.raises(Exception, match="<d> is cut off"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()


def test_large_record_is_streamed_with_bounded_memory():
    compressed = gzip.compress(record("large", bytes(40_000_000)), 1)
    tracemalloc.start()
    with gzip.open(io.BytesIO(compressed)) as stream:
        size = sum(
            len(chunk.data) for chunk in warc.stream_chunks(stream, warc.CHUNK_BYTES)
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 40_000_000 and peak_memory < 2_000_000
