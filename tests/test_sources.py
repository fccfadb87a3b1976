"""Test that file formats round-trip losslessly and that writes to stored tables are atomic."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from reelscope.operators.skew import LookupTable
from reelscope.operators.small import create_small_frame
from reelscope.session import ensure_shared_dir
from reelscope.sources import formats, schemas
from reelscope.sources.store import KeyedTable, StoredTable
from reelscope.sources.tables import read_validated
from reelscope.sources.versions import VersionedFolder, current_folders
from tests.compare import rows

SCHEMA = "id bigint, text string, number double, last string"


@pytest.fixture
def tricky(spark):
    """Build a DataFrame of synthetic edge-case values that file formats often corrupt."""
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        '""',
        "NA",
        "null",
        "0042",
        "id",
        "\ufeff",
        "#",
        "\\",
        "x" * 100_000,
    ]
    texts += [
        "".join(rng.choices('a,"\\\r\n\t \0é😂\u2028', k=i % 9)) for i in range(3000)
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    records = [
        (2**63 - 1 - i, text, numbers[i % 4], rng.choice(texts))
        for i, text in enumerate(texts)
    ]
    return create_small_frame(spark, records, SCHEMA).repartition(3)


def test_csv_round_trip_preserves_values(spark, tricky, tmp_path):
    formats.write_csv(tricky.limit(5), str(tmp_path))
    formats.write_csv(tricky, str(tmp_path))
    assert rows(formats.read_csv(spark, str(tmp_path), SCHEMA)) == rows(tricky)
    assert rows(formats.read_csv(spark, str(tmp_path), SCHEMA), "last") == rows(
        tricky, "last"
    )
    (folder,) = current_folders(spark, str(tmp_path))
    header_prefixes = [file.read_bytes()[:11] for file in Path(folder).glob("*.csv")]
    assert header_prefixes == [b"\xef\xbb\xbfid,text,"] * 3


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        formats.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_json_lines_round_trip_preserves_values(spark, tricky, tmp_path):
    formats.write_json_lines(tricky, str(tmp_path))
    assert rows(formats.read_json_lines(spark, str(tmp_path), SCHEMA)) == rows(tricky)


def test_read_documents_drops_id_and_converts_nan_to_null(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        '{"_id": "1", "score": NaN, "extra": 1}\n{"title": ""}\n'
    )
    schema = "_id string, title string, score double, views bigint"
    documents = formats.read_documents(spark, str(tmp_path), schema)
    assert rows(documents) == [(None, None, None), ("", None, None)]


def test_schema_mismatch_reports_all_errors(spark, tmp_path):
    path = str(tmp_path / "videos")
    create_small_frame(
        spark, [(1, "many")], "video_seq bigint, views string"
    ).write.parquet(path)
    with pytest.raises(
        schemas.SchemaMismatch, match="title .* is missing.* views .* is string"
    ):
        read_validated(spark, path, schemas.VIDEO)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(4, numPartitions=4).filter(
        assert_true(col("id") < 3).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        formats.read_parquet(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(7, 9))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(failing_df, "more")
    assert rows(table.read()) == [(7,), (8,)]


def test_append_is_idempotent_and_old_versions_are_retained(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    table.append(spark.range(1, 2), "crawl-1")
    snapshot = table.read()
    versions = table.versions.live()
    table.rewrite(snapshot.withColumn("id", col("id") + 10))
    table.append(spark.range(1, 2), "crawl-1")
    assert rows(table.read()) == [(10,), (11,)]
    assert rows(snapshot) == [(0,), (1,)]
    assert table.versions.obsolete_folders() == [version.folder for version in versions]


def test_append_label_can_be_reused_after_replace(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.replace(spark.range(1))
        table.append(spark.range(1, 2), "crawl-1")
        assert rows(table.read()) == [(0,), (1,)]


def test_concurrent_write_conflict_rejects_second_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"), folder.new_version():
        formats.publish(spark.range(1), str(tmp_path))
    assert rows(formats.read_parquet(spark, str(tmp_path), "id bigint")) == [(0,)]
    assert len(list(tmp_path.glob("_commits/[0-9]*"))) == 1


@pytest.mark.parametrize("compact_after", [1, 32])
def test_keyed_table_upserts_and_deletes(spark, tmp_path, compact_after):
    schema = "key string, value int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], compact_after=compact_after
    )
    table.upsert(create_small_frame(spark, [("a", 1), ("b", 1), ("c", 1)], schema), "1")
    table.upsert(create_small_frame(spark, [("a", None)], schema), "2")
    existing = table.read(
        among=LookupTable(
            create_small_frame(spark, [("b",), ("c",)], "key string"), "key"
        )
    )
    table.swap(existing, create_small_frame(spark, [("c", 1), ("d", 2)], schema), "3")
    table.upsert(create_small_frame(spark, [("a", 9)], schema), "2")
    assert rows(table.read()) == [("a", None), ("c", 1), ("d", 2)]
    assert len(table.versions.live()) == min(3, compact_after)


def test_aggregating_upserts_are_idempotent_across_compactions(spark, tmp_path):
    def sum_by_key(counts):
        return counts.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], sum_by_key, compact_after=2
    )
    for label in ["1", "2", "3", "1", "11", "3"]:
        table.upsert(
            create_small_frame(spark, [(None, 1), (None, 1), ("a", 1)], schema), label
        )
    assert rows(table.read()) == [(None, 8), ("a", 4)]
    assert len(table.versions.live()) == 2


def test_read_parquet_rejects_superseded_rows_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), "1")
    table.upsert(spark.range(1), "2")
    with pytest.raises(ValueError, match="superseded"):
        formats.read_parquet(spark, str(tmp_path), "id bigint")
    table.compact()
    assert rows(formats.read_parquet(spark, str(tmp_path), "id bigint")) == [(0,)]


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], compact_after=1)
    live_version_counts = []
    for label, size in enumerate([100_000, 1, 20_000]):
        table.upsert(spark.range(size, numPartitions=1), str(label))
        live_version_counts.append(len(table.versions.live()))
    assert live_version_counts == [1, 2, 1]
    assert table.read().count() == 100_000


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_direct_spark_read_returns_current_rows_or_fails(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table", "id bigint")
    table.replace(spark.range(1))
    table.append(spark.range(1, 2), "more")
    assert rows(spark.read.parquet(table.path), "id") == [(0,), (1,)]
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="has_superseded_rows"):
        spark.read.parquet(table.path)

    for _ in range(2):
        formats.write_csv(spark.range(1), f"{tmp_path}/csv")
    with pytest.raises(Exception, match="has_superseded_rows"):
        spark.read.schema("id bigint").csv(f"{tmp_path}/csv")


def test_direct_spark_read_fails_after_aborted_write(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), versions.new_version() as folder:
        spark.range(1).write.parquet(folder)
        raise KeyboardInterrupt
    assert rows(formats.publish(spark.range(1), str(tmp_path))) == [(0,)]
    with pytest.raises(Exception, match="has_superseded_rows"):
        spark.read.parquet(str(tmp_path))
