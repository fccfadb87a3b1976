"""Test the reports and the end-to-end pipeline on sample and empty tables."""

import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelscope import plain_sql
from reelscope.llm import queries, stages
from reelscope.llm.tables import tokenizer_path
from tests.compare import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS

REPORTS = [
    report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
]


def test_empty_tables_return_empty_results(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        jobs = [corpus_pipeline.run, *REPORTS]
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


@pytest.mark.parametrize(
    "report", [queries.duplicate_groups, queries.embedding_duplicates]
)
def test_duplicate_reports_match_reference_sql(spark, sample_dir, tmp_path, report):
    """The sample embeddings have no near-duplicates, so the test generates noisy copies."""
    vectors = pd.concat([pd.read_parquet(f"{sample_dir}/embeddings.parquet")] * 3)
    noise = np.random.default_rng(0).normal(scale=0.034, size=(len(vectors), 64))
    vectors["embedding"] = list(np.float32(np.stack(vectors.embedding) + noise))
    vectors.assign(vec_id=range(len(vectors))).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    with duckdb.connect() as connection:
        for table_path in tmp_path.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(
            plain_sql.load_statement(report.__name__)
        ).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_table(report(spark, str(tmp_path)).toArrow(), expected)


@pytest.mark.parametrize(
    ("report", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, sample_dir, report, label
):
    scored = report(spark, sample_dir).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in held_out.doc_id} == {1}
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.96
        and is_correct.groupby(held_out[label]).mean().min() >= 0.8
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    """Extend the sample with edge cases, a duplicate row, a null ID and a conflicting column."""
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    edge_cases = pd.DataFrame(
        {"doc_id": [None, *range(5000, 5006)], "text": EDGE_CASE_TEXTS[::-1]}
    )
    docs = pd.concat(
        [docs.convert_dtypes(), edge_cases.convert_dtypes(), docs[:1]]
    ).assign(_score="mine")
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    labels.to_parquet(tmp_path / "labels.parquet")
    segments = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    high_quality, non_toxic, deduplicated, redacted = (
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(output) == list(docs)
        for output in (high_quality, non_toxic, deduplicated, redacted)
    )

    retention_rate = (
        labels.doc_id.isin(high_quality.doc_id).groupby(labels.quality).mean()
    )
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.98
    labels = labels[labels.doc_id.isin(high_quality.doc_id)]
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[1] < 0.15 and retention_rate[0] > 0.98
    assert (
        non_toxic.text.dropna().duplicated().any()
        and deduplicated.text.dropna().is_unique
    )
    secret_pattern = r"[0-9a-f]{24}"
    assert (
        deduplicated.text.str.contains(secret_pattern).any()
        and not redacted.text.str.contains(secret_pattern).any()
    )
    with_length = redacted.dropna(subset="n_chars")
    assert (
        len(redacted) == len(deduplicated)
        and (with_length.text.str.len() == with_length.n_chars).all()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(stages.PACKING_TOKENIZER))
    packed = (
        segments.fillna({"doc_id": -1})
        .sort_values("start")
        .groupby("doc_id")
        .ids.agg(b"".join)
    )
    assert len(packed) == len(redacted)
    for doc_id, text in zip(redacted.doc_id.fillna(-1), redacted.text.fillna("")):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed[doc_id], "<u4").tolist() == [
            *ids,
            stages.EOS_TOKEN_ID,
        ]
    assert set(segments.groupby("sequence_id").length.sum()[:-1]) == {
        stages.CONTEXT_LENGTH
    }
