"""Test embedding near-duplicate detection against brute force on synthetic vectors."""

import numpy as np
import pytest

from reelscope.llm.cross_polytope import CrossPolytopeLsh, hadamard_transform
from reelscope.llm.embedding_duplicates import find_embedding_components
from reelscope.operators.small import create_small_frame
from tests.compare import rows
from tests.llm.corpus import compute_connected_components, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [[(-1) ** (a & b).bit_count() for a in range(16)] for b in range(16)]
    )
    assert (hadamard_transform(np.eye(16)) == matrix).all()


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_pairs_at_the_threshold_share_a_bucket(dimensions):
    rng = np.random.default_rng(0)
    base = normalise_vectors(rng.normal(size=(1000, dimensions)))
    noise = rng.normal(size=(1000, dimensions))
    orthogonal = normalise_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )

    def collision_rate(vectors, lsh):
        a, b = lsh.buckets(base), lsh.buckets(vectors)
        return (a[:, :, None] == b[:, None]).any(axis=(1, 2)).mean()

    similar = 0.93 * base + np.sqrt(1 - 0.93**2) * orthogonal
    assert (
        collision_rate(similar, CrossPolytopeLsh())
        >= 0.995
        > collision_rate(similar, CrossPolytopeLsh(probes=1))
    )
    assert collision_rate(orthogonal, CrossPolytopeLsh()) < 0.02


@pytest.mark.parametrize(
    ("cosine", "dimensions", "count"),
    [
        (0.7, 64, 1000),
        (0.85, 300, 1000),
        (0.93, 64, 10**9),
        (0.93, 2, 1000),
        (1.0, 8, 0),
    ],
)
def test_auto_sized_lsh_maintains_recall(cosine, dimensions, count):
    base, noise = np.random.default_rng(7).normal(size=(2, 300, dimensions))
    base = normalise_vectors(base)
    orthogonal = normalise_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    lsh = CrossPolytopeLsh.sized_for(cosine, dimensions, count)
    base_buckets, similar_buckets = map(
        lsh.buckets, (base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal)
    )
    assert all(set(a) & set(b) for a, b in zip(base_buckets, similar_buckets))


@pytest.mark.parametrize("count", [200, 20_000])
def test_auto_sized_lsh_limits_collisions_of_unrelated_vectors(count):
    lsh = CrossPolytopeLsh.sized_for(0.93, 32, count)
    buckets = lsh.buckets(
        normalise_vectors(np.random.default_rng(3).normal(size=(count, 32)))
    )
    bucket_sizes = np.unique(buckets, return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / (count * lsh.tables) < 2


def test_edge_counts_and_components_match_brute_force(spark):
    """A third of the vectors form one cluster near the threshold, spanning several blocks."""
    rng = np.random.default_rng(1)
    cluster_ids = np.where(np.arange(240) % 3, rng.integers(30, size=240), 0)
    centres = rng.normal(size=(30, 24))[cluster_ids]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.1, 0.3], (240, 1)
    )
    labels = rng.choice([1, 1, 1, 2], 240)
    adjacency = (normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = compute_connected_components(range(240), np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i) for i in range(240)
    ]
    df = create_small_frame(
        spark, zip(range(240), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert rows(find_embedding_components(df, 0.93, block_points=8)) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    records = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    records += [
        (200, [1.0, 1.0], None),
        (201, [1.0, 1.0], None),
        (202, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [
        (None, [1.0, 1.0], 1),
        (1, [1e300, 1e300], 1),
        *[(2, [1e-300, 1e-300], 1)] * 2,
    ]
    df = add_conflicting_columns(
        create_small_frame(spark, records, SCHEMA), "point", "n_links", "kept", "vector"
    )
    connected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert rows(find_embedding_components(df, 0.93)) == [
        (None, 0, None, True),
        *connected,
        *singletons,
    ]
