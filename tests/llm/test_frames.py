"""Test the utilities shared by all corpus operators."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, unhex

from reelscope.llm import frames
from reelscope.llm.syncmers import SyncmerSelector
from reelscope.llm.training import is_held_out, sample_texts, training_labels
from reelscope.llm.union_find import find_component_roots
from reelscope.operators.small import create_small_frame
from tests.compare import rows
from tests.llm.corpus import documents, compute_connected_components


def test_slices_are_bounded_without_splitting_rows():
    texts = pa.array(["a" * 300] * 10 + ["b" * 5000, None, ""])
    chunks = [chunk for (chunk,) in frames.iter_slices([texts], 1000)]
    assert pa.concat_arrays(chunks).equals(texts)
    assert max(map(len, chunks)) <= 3


def test_map_groups_handles_groups_spanning_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(200).withColumn("key", col("id") % 9)
    sums = frames.map_groups(
        df, ["key"], lambda group: [np.array([np.sum(group["id"])])], "total long", 2
    )
    assert rows(sums) == sorted((sum(range(key, 200, 9)),) for key in range(9))


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    result = frames.with_computed_columns(
        invalid_df, lambda t: [t], [frames.text_of("text")], "seen string"
    )
    assert result.first().seen == "a�b"


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['reelscope'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(SyncmerSelector()),
        check=True,
    )


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_union_find_handles_shuffled_chain_and_star_graphs(spark, task_links):
    chain = random.Random(1).sample(range(-40, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 800)),
        (7777, 7777),
    ]
    actual = find_component_roots(
        create_small_frame(spark, edges, "a long, b long").repartition(3), task_links
    )
    expected = compute_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(rows(actual)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    ids = spark.range(9).toDF("doc_id")
    held_out = {doc_id for (doc_id,) in rows(ids.filter(is_held_out()))}
    unlabelled_id, conflicting_id, *valid_ids = sorted(set(range(9)) - held_out)
    records = [(i, None if i == unlabelled_id else 1) for i in range(9)] * 2 + [
        (conflicting_id, 0)
    ]
    labels = training_labels(
        create_small_frame(spark, records, "doc_id long, toxic int"), "toxic"
    )
    assert held_out and rows(labels) == [(doc_id, 1) for doc_id in valid_ids]


def test_sample_is_bounded_and_ignores_partitioning_and_duplicates(spark):
    docs = documents(spark, map(str, range(50)))
    duplicated = docs.union(docs).repartition(3)
    sample = rows(sample_texts(docs, docs.select("doc_id"), 10))
    assert len(sample) == 10 and sample == rows(
        sample_texts(duplicated, duplicated.select("doc_id"), 10)
    )
