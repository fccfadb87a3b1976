"""Test minimum-cost flow against exhaustive search, and resharding on synthetic documents."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelscope.llm.min_cost_flow import solve_min_cost_flow
from reelscope.llm.resharding import ShardedTable, with_shard_positions
from reelscope.operators.small import create_small_frame
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_is_feasible_and_optimal(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(4, size=3)
    costs = rng.integers(9, size=(3, 3))
    capacities = rng.multinomial(sizes.sum() + seed % 2, [1 / 3] * 3)
    splits = [
        [row for row in product(range(4), repeat=3) if sum(row) == size]
        for size in sizes
    ]
    feasible = [
        plan
        for plan in np.array([*product(*splits)])
        if (plan.sum(0) <= capacities).all()
    ]
    flow = solve_min_cost_flow(sizes, capacities, costs)
    assert any((flow == plan).all() for plan in feasible)
    assert (flow * costs).sum() == min((plan * costs).sum() for plan in feasible)


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="cannot hold"):
        solve_min_cost_flow(np.array([5]), np.array([2, 2]), np.ones((1, 2), int))


def test_reshard_moves_only_excess_data_and_reuses_other_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 900, 5 + n % 30) for n in range(1200)),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "shard", "size", "block", "target", "_move"
    )
    original = ShardedTable.write(docs, f"{tmp_path}/old", 3)
    capacities = [*(original.sizes() + [-30_000, 0, 10_000]), 20_000]
    resharded = original.reshard(f"{tmp_path}/new", capacities)
    assert np.abs(resharded.sizes() - capacities).max() < 200
    assert resharded.moved_bytes == pytest.approx(30_000, abs=200)
    assert rows(resharded.read().drop("shard")) == rows(original.read().drop("shard"))
    assert rows(resharded.read(), "doc_id", "text", "target") == rows(
        docs, "doc_id", "text", "target"
    )
    assert [shards for _, shards in resharded.folders] == [{1, 2}, {0, 1, 2, 3}]
    assert not (tmp_path / "new" / "shard=1").exists()
    assert len(set(rows(resharded.read(), "text", "shard"))) == len(set(texts))
    assert rows(ShardedTable.open(spark, f"{tmp_path}/new").read()) == rows(
        resharded.read()
    )

    consolidated = resharded.reshard(f"{tmp_path}/fewer", 2)
    assert (
        np.ptp(consolidated.sizes()) < 1000
        and consolidated.sizes().sum() == original.sizes().sum()
    )


def test_oversized_duplicate_group_is_split_and_slots_are_contiguous(spark, tmp_path):
    input_rows = [(None, generate_text(0, 20))] * 1000 + [
        (n, generate_text(n, 20)) for n in range(1, 2000)
    ]
    input_rows.append((0, generate_text(-1, 5000)))
    docs = create_small_frame(spark, input_rows, "doc_id long, text string")
    resharded = ShardedTable.write(docs, f"{tmp_path}/old", 2).reshard(
        f"{tmp_path}/new", 8
    )
    assert np.ptp(resharded.sizes()) < 0.02 * resharded.sizes().mean()
    positions = rows(
        with_shard_positions(resharded.read(), ["doc_id"]), "shard", "slot"
    )
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]
    assert len(positions) == len(input_rows)
