"""Write WARC 1.1 archives (ISO 28500) from executors and read them back as a table of chunks.

The reader never loads a whole record into memory. Each payload is streamed into rows keyed by
record id and chunk number, each with a running digest, so a record may exceed a task's memory or
Spark's row size limit.

Tasks open the archives through ``pyarrow.fs``, so a folder may be a shared mount or an HDFS, S3,
GCS or Azure URI. A folder without a scheme resolves against Spark's default file system.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    sha2,
    unhex,
    when,
)

from reelscope.llm.frames import map_partitions
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.skew import LookupTable, lookup_join
from reelscope.sources.versions import qualified_uri

CHUNK_BYTES = 1 << 16
SEGMENT_BYTES = 1 << 25
BATCH_BYTES = 1 << 23
MAX_HEADER_BYTES = 1 << 20
GZIP_LEVEL = 3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "Page-ID"
SEGMENT_SCHEMA = "path string, start long, length long"
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, data binary, bytes_so_far long,"
    " digest_so_far string, headers map<string, string>"
)


class Chunk(NamedTuple):
    """A row of the chunk table."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    data: bytes | None
    bytes_so_far: int
    digest_so_far: str
    headers: dict[str, str] | None


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI by normalizing the S3 scheme."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id: int | None, payload_key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{payload_key}')}>"


def _serialize_record(
    page: dict, payload: pa.Buffer, date: str
) -> Iterator[bytes | pa.Buffer]:
    """Yield a page's WARC record in parts. A revisit has the HTTP header but no payload."""
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += f"Content-Length: {page['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'])}",
        "WARC-Profile": REVISIT_PROFILE if page["revisit"] else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["key"]) if page["revisit"] else None
        ),
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode()
    yield from (
        payload[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(payload), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def _write_archive(
    folder: str, date: str, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[list]]:
    """Write a partition to one archive, one gzip member per record, and yield its segments."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, directory = FileSystem.from_uri(to_arrow_uri(folder))
    fs.create_dir(directory)
    filename = f"{uuid.uuid4().hex}.warc.gz"
    offsets = [0]
    with fs.open_output_stream(f"{directory}/{filename}", None, 1 << 20) as archive:
        for batch in itertools.chain([first_batch], batches):
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                if archive.tell() - offsets[-1] >= segment_bytes:
                    offsets.append(archive.tell())
                compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
                for part in _serialize_record(page, payload.as_buffer(), date):
                    archive.write(compressor.compress(part))
                archive.write(compressor.flush())
        lengths = [
            end - start for start, end in itertools.pairwise([*offsets, archive.tell()])
        ]
    yield [[f"{folder}/{filename}"] * len(offsets), offsets, lengths]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder``, one record per row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response record, and its duplicates become revisit records that refer to it. Returns
    the segments for ``read_chunks``, which are also written to ``<folder>/segments``. Only archives
    listed in that manifest are valid, because a failed task may leave a partial file behind.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Rows with the same id and payload produce duplicate records. Other columns are ignored, and
    empty input produces no archive. ``pages`` is evaluated more than once, so pass a table scan.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("key"),
    )
    by_payload = hashed_pages.filter(col("size") >= min_revisit_bytes).groupBy("key")
    payload_stats = by_payload.agg(
        F.min("page_id").alias("first_id"), count("*").alias("n")
    )
    duplicates = LookupTable(
        materialize_to_storage(payload_stats.filter("n > 1").drop("n")), "key"
    )
    first_id = col("shared.first_id")
    is_revisit = first_id.isNotNull() & ~first_id.eqNullSafe(col("page_id"))
    records = duplicates.join(hashed_pages, "key", "left", "shared").select(
        *["page_id", "url", "size", "key", first_id],
        is_revisit.alias("revisit"),
        unhex(sha1("payload")).alias("sha1"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    archives_uri = qualified_uri(pages.sparkSession, f"{folder}/archives")
    write_partition = partial(_write_archive, archives_uri, date, segment_bytes)
    map_partitions(records, write_partition, SEGMENT_SCHEMA).write.parquet(
        f"{folder}/segments"
    )
    return pages.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List externally written ``.warc`` and ``.warc.gz`` files as one segment per file."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    segments = files.select("_metadata.file_path", lit(0).cast("long"), "length")
    return segments.toDF("path", "start", "length")


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if not line.strip(b"\r\n"):
            break
    return lines


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's header into a dict keyed by lowercase field name."""
    lines = _read_header_lines(stream, MAX_HEADER_BYTES)
    unfolded = b"".join(lines).replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    pairs = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    fields = {name.lower(): value.strip() for name, colon, value in pairs if colon}
    if not fields.get("content-length", "").isdigit() or lines[-1].strip():
        raise ValueError("a record's header is incomplete")
    return fields


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from an uncompressed WARC stream, excluding HTTP headers."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record cannot start with {line[:40]!r}")
        fields = _read_header_fields(stream)
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= sum(
                map(len, _read_header_lines(stream, min(size, MAX_HEADER_BYTES)))
            )
        record_id = fields.get("warc-record-id")
        hasher = hashlib.sha1()
        bytes_read = 0
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            data = stream.read(min(chunk_bytes, size - start))
            hasher.update(data)
            bytes_read += len(data)
            if bytes_read < min(start + chunk_bytes, size):
                raise ValueError(f"record {record_id} is cut off")
            is_last = bytes_read == size
            digest = _base32(hasher.digest())
            yield Chunk(
                record_id,
                chunk_no,
                is_last,
                data,
                bytes_read,
                digest,
                fields if is_last else None,
            )


def _read_segments(
    chunk_bytes: int, with_data: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for segment in (row for batch in batches for row in batch.to_pylist()):
        fs, path = FileSystem.from_uri(to_arrow_uri(segment["path"]))
        with fs.open_input_file(path) as file:
            raw = file.get_stream(segment["start"], segment["length"])
            decompressed = (
                pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw
            )
            for chunk in stream_chunks(
                io.BufferedReader(decompressed, CHUNK_BYTES), chunk_bytes
            ):
                rows.append(chunk if with_data else chunk._replace(data=None))
                buffered_bytes += len(chunk.data) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_chunks(
    segments: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Stream records from archive segments into rows with at most ``chunk_bytes`` of payload.

    Each row has ``record_id``, a zero-based ``chunk_no``, ``is_last``, ``data``, and the cumulative
    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1). A record's last chunk also carries its
    ``headers``. An empty payload produces one empty chunk. If ``with_data`` is false, payloads are
    still hashed but ``data`` is null. A malformed or truncated record fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError(f"a chunk must hold at least one byte, not {chunk_bytes}")
    repartitioned = segments.select("path", "start", "length").repartition(
        max(segments.count(), 1)
    )
    return map_partitions(
        repartitioned, partial(_read_segments, chunk_bytes, with_data), CHUNK_SCHEMA
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the size and digest computed from its full payload.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` (a page id) and ``intact`` (whether the computed digest
    matches the header). A revisit takes its size and digest from the record it refers to, or has
    nulls if that record is missing. Frequently revisited records are salted to avoid join skew.
    """
    headers = col("headers")
    records = materialize_to_storage(
        chunks.filter("is_last").select(
            "record_id",
            headers[PAGE_FIELD.lower()].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["warc-payload-digest"].alias("declared"),
            headers["warc-refers-to"].alias("original"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_columns = records.columns[-2:]
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["original"])
    revisits = records.filter(is_revisit).drop(*payload_columns)
    resolved = lookup_join(revisits, originals, ["original"], ["record_id"])
    digest_matches = col("declared") == concat(lit("sha1:"), "payload_digest")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "record_id",
        "page_id",
        "url",
        "record_type",
        *payload_columns,
        "refers_to",
        digest_matches.alias("intact"),
    )
