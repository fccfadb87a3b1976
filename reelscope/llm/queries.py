"""Predefined reports for the corpus operators, as functions of ``(spark, data_dir)``.

Each applies one operator to a whole table and reduces large outputs, such as token ids, to
digests that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reelscope.llm import quality, stages, toxicity
from reelscope.llm.byte_bpe import ByteBpe
from reelscope.llm.embedding_duplicates import find_embedding_components
from reelscope.llm.near_duplicates import NearDuplicateDetector
from reelscope.llm.secret_scan import RULES, SecretScanner, generate_labelled_samples
from reelscope.llm.tables import read_corpus_table, tokenizer_path
from reelscope.llm.training import is_held_out
from reelscope.llm.warc import index_records, read_chunks, write_warc
from reelscope.session import resolve_run_dir


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule matches, and all spans.

    A rule's span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = _read_documents(spark, data_dir)
    scanned = SecretScanner.fit(generate_labelled_samples(docs)).scan(
        docs, with_names=True
    )
    return scanned.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine threshold 0.93) and connected component."""
    return find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back in chunks, and index the records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    chunks = read_chunks(
        write_warc(pages, resolve_run_dir(spark, output_dir)), with_data=False
    )
    records = index_records(chunks)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        stages.fit_quality(spark, docs, data_dir).score(docs), quality.THRESHOLD
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    bpe = ByteBpe.from_rank_file(tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return bpe.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", *digests
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        stages.fit_toxicity(spark, docs, data_dir).score(docs),
        toxicity.TOXICITY_THRESHOLD,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    pieces = stages.pack_sequences(
        spark, _read_documents(spark, data_dir), data_dir, tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (3-word shingle similarity of at least 0.85)."""
    return NearDuplicateDetector(words=3, threshold=0.85).components(
        _read_documents(spark, data_dir)
    )
