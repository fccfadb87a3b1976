"""Minimum-cost flow solver for redistributing data from old shards to capacity-limited new ones."""

from __future__ import annotations

import numpy as np


def _shortest_paths(
    is_source: np.ndarray, flow: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual network, where reverse edges cancel existing flow.

    Returns the distance to each new shard, the predecessor (old shard) of each new shard, and the
    predecessor (new shard) of each old shard, or -1 at the start of a path.
    """
    old_dist = np.where(is_source, 0.0, np.inf)
    old_pred = np.full(len(is_source), -1)
    new_dist = np.full(costs.shape[1], np.inf)
    new_pred = np.full(costs.shape[1], -1)
    while True:
        forward_dist = old_dist[:, None] + costs
        new_pred = np.where(
            forward_dist.min(axis=0) < new_dist, forward_dist.argmin(axis=0), new_pred
        )
        new_dist = forward_dist.min(axis=0)
        reverse_dist = np.where(flow > 0, new_dist - costs, np.inf)
        improved = reverse_dist.min(axis=1) < old_dist
        if not improved.any():
            return new_dist, new_pred, old_pred
        old_pred[improved], old_dist[improved] = (
            reverse_dist.argmin(axis=1)[improved],
            reverse_dist.min(axis=1)[improved],
        )


def solve_min_cost_flow(
    sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow matrix from old shards (rows) to new shards (columns).

    ``costs`` are integer costs per unit. Uses the successive shortest paths algorithm; the problem
    size depends on the number of shards, not on how much data they hold.
    """
    supply = np.array(sizes, np.int64)
    free_capacity = np.array(capacities, np.int64)
    if (free_capacity < 0).any() or free_capacity.sum() < supply.sum():
        raise ValueError(f"the capacities cannot hold {supply.sum()} bytes")
    flow = np.zeros(costs.shape, np.int64)
    while supply.any():
        distances, new_pred, old_pred = _shortest_paths(supply > 0, flow, costs)
        new_shards = [np.where(free_capacity > 0, distances, np.inf).argmin()]
        old_shards = []
        while new_shards[-1] >= 0:
            old_shards.append(new_pred[new_shards[-1]])
            new_shards.append(old_pred[old_shards[-1]])
        forward_edges = (old_shards, new_shards[:-1])
        reverse_edges = (old_shards[:-1], new_shards[1:-1])
        bottleneck = min(
            supply[old_shards[-1]], free_capacity[new_shards[0]], *flow[reverse_edges]
        )
        flow[forward_edges] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[old_shards[-1]] -= bottleneck
        free_capacity[new_shards[0]] -= bottleneck
    return flow
