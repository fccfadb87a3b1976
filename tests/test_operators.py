"""Test the generic operators against brute force, with one key holding at least 1/3 of the rows."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from reelscope.operators import histogram, keyed, ordered, skew, time_joins, words
from reelscope.operators.components import connected_components
from reelscope.operators.lineage import materialize
from reelscope.operators.moments import compute_moments, compute_moments_by_group
from reelscope.operators.small import create_small_frame
from tests.awkward import START
from tests.compare import rows


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(40)}"])


@pytest.fixture
def data():
    rng = random.Random(2)
    values = [rng.choice([None, 0, 0, rng.randrange(99)]) for _ in range(3000)]
    return [
        (row_id, generate_skewed_key(rng), value) for row_id, value in enumerate(values)
    ]


@pytest.fixture
def frame(spark, configure, data):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return create_small_frame(
        spark, data, "id bigint, key string, value bigint"
    ).repartition(5)


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_rows_are_numbered_without_gaps(frame):
    numbered = ordered.number_rows(frame, [desc("id")], "number", start=10**12)
    assert rows(numbered, "id", "number") == [
        (i, 10**12 + 2999 - i) for i in range(3000)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_across_partitions(frame, data, keys):
    totals, prefix_sums = {}, []
    for _, key, value in data:
        group = key if keys else "all"
        prefix_sums.append((group, totals.get(group, 0)))
        totals[group] = totals.get(group, 0) + (value or 0)
    result = materialize(
        ordered.running_totals(frame.fillna(0), keys, ["id"], ["value"])
    )
    expected = [
        (i, prefix_sum, totals[group])
        for i, (group, prefix_sum) in enumerate(prefix_sums)
    ]
    assert rows(result, "id", "value_before", "value_total") == expected
    assert get_max_partition_fraction(result) < 0.3


def test_previous_value_forward_fills_across_all_null_partitions(frame, data):
    sparse = frame.withColumn("value", when(col("id") % 1500 < 20, col("value")))
    last_value_by_key, expected = {}, []
    for row_id, key, value in data:
        expected.append((row_id, last_value_by_key.get(key)))
        if row_id % 1500 < 20 and value is not None:
            last_value_by_key[key] = value
    result = ordered.previous_value(sparse, ["key"], ["id"], "value", "previous")
    assert rows(result, "id", "previous") == expected


@pytest.mark.parametrize("limit", [1, 100, 1500])
def test_top_n_per_group_with_small_and_large_limits(frame, data, limit):
    counts, expected = {}, []
    for row_id, key, _ in data:
        counts[key] = counts.get(key, 0) + 1
        if counts[key] <= limit:
            expected.append((row_id, counts[key]))
    assert (
        rows(
            keyed.top_n_per_group(frame, ["key"], ["id"], limit, "place"), "id", "place"
        )
        == expected
    )


def test_quantiles_are_exact(frame, data):
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    quantiles = [histogram.quantile("value", fraction) for fraction in fractions]
    result = histogram.histogram(frame, ["key"], "value").groupBy("key").agg(*quantiles)
    for key, *values in result.collect():
        group_values = [
            value for _, row_key, value in data if row_key == key and value is not None
        ]
        assert values == pytest.approx(np.quantile(group_values, fractions))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_splits_hot_keys(frame, monkeypatch, how):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 10)
    lookup = frame.filter("key <> 'k1'").groupBy("key").count()
    joined = materialize(skew.lookup_join(frame, lookup, ["key"], ["id"], how))
    assert rows(joined) == rows(frame.join(lookup, "key", how))
    assert get_max_partition_fraction(joined) < 0.3


def test_update_by_key_sets_nulls_and_inserts_nothing(spark):
    target = create_small_frame(spark, [(1, "a"), (2, "b")], "id int, old string")
    updates = create_small_frame(
        spark, [(1, None, 5), (3, "c", 6)], "id int, old string, new int"
    )
    assert rows(keyed.update_by_key(target, updates, "id")) == [
        (1, None, 5),
        (2, "b", None),
    ]


def test_update_first_match_leaves_later_duplicates_unchanged(spark):
    records = [(2, "a", 0), (1, "a", 0), (3, "b", 0)]
    target = create_small_frame(spark, records, "id int, key string, n int")
    updates = create_small_frame(spark, [("a", 7), ("c", 8)], "key string, n int")
    updated = keyed.update_first_match(target, updates, "key", "id")
    assert rows(updated) == [(1, "a", 7), (2, "a", 0), (3, "b", 0)]


def test_time_joins_match_brute_force(spark):
    rng = random.Random(3)

    def generate_events(count):
        seconds = [
            rng.randrange(60) * 300 + rng.choice([0, 0, 0.000001]) for _ in range(count)
        ]
        keys = [generate_skewed_key(rng) or "k" for _ in seconds]
        return [
            (i, keys[i], START + timedelta(seconds=s)) for i, s in enumerate(seconds)
        ]

    asks = generate_events(500)
    offers = generate_events(200)
    left = create_small_frame(spark, asks, "ask int, key string, at timestamp")
    right = create_small_frame(spark, offers, "offer int, key string, at timestamp")
    expected_asof, expected_interval = [], []
    for ask, key, ask_ts in asks:
        candidates = [
            (ts - ask_ts, offer) for offer, k, ts in offers if k == key and ts >= ask_ts
        ]
        expected_asof.append((ask, min(candidates)[1] if candidates else None))
        in_interval = [
            offer for delay, offer in candidates if delay <= timedelta(seconds=600)
        ]
        expected_interval.append((ask, min(in_interval, default=None)))
    matched = time_joins.asof_join_forward(left, right, "key", "at", ["ask"], "offer")
    assert rows(matched, "ask", "match.offer") == expected_asof
    matched = time_joins.interval_join_min(left, right, "key", "at", 600, ["ask"])
    assert rows(matched, "ask", "match.offer") == expected_interval


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(20_000)]
    star = [(-1, -node) for node in range(2, 10_000)]
    edges = [*chain, *star, (50_000, 50_001), (50_001, 50_000), (60_000, 60_000)]
    labels = connected_components(create_small_frame(spark, edges, "a int, b int"))
    groups = (
        labels.groupBy("root")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("root")
    )
    assert rows(groups) == [(-9999, -1, 9999), (0, 20_000, 20_001), (50_000, 50_001, 2)]


def test_merged_group_moments_match_global_moments(frame, data):
    filled = frame.fillna(0)
    by_group = compute_moments_by_group(filled, ["id", "value"], col("id") < 100)
    matrix = np.array([(row_id, value or 0) for row_id, _, value in data])
    for moments in (
        by_group[True] + by_group[False],
        compute_moments(filled, ["id", "value"]),
    ):
        assert moments.mean == pytest.approx(matrix.mean(axis=0))
        assert moments.scatter == pytest.approx(np.cov(matrix.T) * 2999)


@pytest.mark.parametrize("inline_bytes", [0, words.INLINE_BYTES])
def test_remove_words_with_and_without_inlining(spark, monkeypatch, inline_bytes):
    monkeypatch.setattr(words, "INLINE_BYTES", inline_bytes)
    word_lists = [["b", "the", "a", "b", "the"], ["a"], ["the"], None]
    df = create_small_frame(spark, enumerate(word_lists), "id int, words array<string>")
    stop_words = skew.LookupTable(
        create_small_frame(spark, [("the",)], "word string"), "word"
    )
    filtered = words.remove_words(df, "id", "words", stop_words)
    assert rows(filtered) == [(0, ["b", "a", "b"]), (1, ["a"]), (2, []), (3, None)]


def test_hot_key_top_n_candidates_do_not_grow_with_partition_count(spark):
    def get_candidates(num_partitions):
        df = spark.range(4000, numPartitions=num_partitions).withColumn(
            "key", col("id") * 0
        )
        return rows(keyed.top_n_candidates(df, ["key"], ["id"], 10), "id")

    candidates_8 = get_candidates(8)
    candidates_80 = get_candidates(80)
    assert len(candidates_8) == len(candidates_80) == 40
    assert candidates_8[:10] == candidates_80[:10] == list(zip(range(10)))


def test_top_n_per_group_gives_same_result_with_explicit_hot_keys(frame):
    hot_keys = skew.HotKeys(frame, ["key"])
    result = keyed.top_n_per_group(frame, ["key"], ["id"], 7, "place", hot_keys)
    assert rows(result) == rows(
        keyed.top_n_per_group(frame, ["key"], ["id"], 7, "place")
    )


def test_column_quantiles_across_partitions(frame, data):
    fractions = [0, 0.1, 0.5, 0.999, 1]
    df = frame.withColumn("absent", lit(None).cast("int"))
    result = histogram.column_quantiles(df, ["id", "value", "absent"], fractions)
    values = [value for *_, value in data if value is not None]
    assert result["id"] == pytest.approx(np.quantile(range(3000), fractions))
    assert result["value"] == pytest.approx(np.quantile(values, fractions))
    assert result["absent"] == [None] * 5
