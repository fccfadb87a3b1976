"""Test that jobs with retried tasks produce the same results as a failure-free run."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import TaskContext

import corpus_pipeline
from reelscope.llm import frames, queries
from reelscope.llm.resharding import ShardedTable
from reelscope.llm.tables import read_corpus_table
from tests.compare import rows


def run_jobs(spark, data_dir, output_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    jobs = [
        lambda: corpus_pipeline.run(spark, data_dir, f"{output_dir}/pipeline"),
        lambda: queries.archived_pages(spark, data_dir, f"{output_dir}/warc"),
        lambda: queries.embedding_duplicates(spark, data_dir),
        lambda: ShardedTable.write(docs, f"{output_dir}/old", 3)
        .reshard(f"{output_dir}/new", 5)
        .read(),
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(lambda job: rows(job()), jobs))


def test_results_are_unchanged_when_every_python_task_is_retried(
    spark, tiny_dir, tmp_path, monkeypatch
):
    """The failure is injected after a task has done its work, as it emits its first batch."""
    expected = run_jobs(spark, tiny_dir, tmp_path / "calm")
    original_batch = frames._batch

    def fail_first_attempt(columns, schema):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")
        return original_batch(columns, schema)

    monkeypatch.setattr(frames, "_batch", fail_first_attempt)
    assert run_jobs(spark, tiny_dir, tmp_path / "lossy") == expected
    baseline_file_count, retry_file_count = (
        len(list((tmp_path / name).rglob("*.warc.gz"))) for name in ("calm", "lossy")
    )
    assert retry_file_count == 2 * baseline_file_count > 0
