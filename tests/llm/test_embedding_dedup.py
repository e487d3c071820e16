"""Tests that tiled similarity search finds the same matches as brute-force pairwise comparison."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import min_component_keys
from tests.llm.support import assert_rows, create_documents_df, read_table_rows
from traitlens.llm import jobs, tiling
from traitlens.llm.embedding_dedup import embedding_groups, principal_axes
from traitlens.runtime.literals import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_groups(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    indices_by_block = defaultdict(list)
    for index, (_, vector, label) in enumerate(rows):
        is_finite = all(x is not None and math.isfinite(x) for x in vector or ())
        if label is not None and is_finite and any(vector or ()):
            indices_by_block[label, len(vector)].append(index)
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for indices in indices_by_block.values():
        matrix = np.array([rows[index][1] for index in indices])
        squared_norms = (matrix**2).sum(axis=1)
        cosines = matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
        adjacency[np.ix_(indices, indices)] = cosines >= threshold
    np.fill_diagonal(adjacency, False)
    keys = [key for key, _, _ in rows]
    groups = zip(
        keys, adjacency.sum(axis=1), min_component_keys(keys, adjacency), strict=True
    )
    return [
        (key, n_links, component, key == component)
        for key, n_links, component in groups
    ]


def test_groups_clusters_chains_duplicates_and_invalid_vectors(spark, cluster_like):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 16)) * np.linspace(2, 0.2, 16)
    points = (
        centroids[rng.integers(0, 6, 500)] + rng.normal(size=(500, 16)) * 0.4
    ).tolist()
    chain = [[math.cos(step * 0.3), math.sin(step * 0.3)] for step in range(15)]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    vectors = [*points, *chain, *[points[0]] * 250, *invalid, [1.0], [2.0], [1.0, -0.0]]
    rows = [(key, vector, int(key < 100)) for key, vector in enumerate(vectors)]
    rows += [
        rows[3],
        (None, points[5], 1),
        (None, points[5], 7),
        *[(2_000, points[0], None)] * 2,
    ]

    groups = embedding_groups(create_documents_df(spark, rows, SCHEMA), tile_vectors=64)

    assert_rows(groups, expected_groups(rows))


# Small tiles produce many panels; large tiles are split into several strips.
@pytest.mark.parametrize("tile_vectors", [40, 600])
def test_groups_dense_cluster_and_isolated_pairs(spark, tile_vectors):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=(700, 64)) + 3.7
    scattered = rng.normal(size=(900, 64))
    near_duplicates = scattered[:200] + rng.normal(size=(200, 64)) * 0.39
    vectors = np.vstack([cluster, scattered, near_duplicates]).tolist()
    rows = [(key, vector, 0) for key, vector in enumerate(vectors)]

    groups = embedding_groups(
        create_small_dataframe(spark, rows, SCHEMA), tile_vectors=tile_vectors
    )

    assert_rows(groups, expected_groups(rows))


def test_prunes_most_tile_pairs_on_clustered_data(spark, monkeypatch, caplog):
    monkeypatch.setattr(tiling, "_FAMILY_SIZE", 6)
    rng = np.random.default_rng(4)
    vectors = (
        rng.normal(size=(30, 64)).repeat(100, axis=0)
        + rng.normal(size=(3_000, 64)) * 0.3
    )
    rows = [
        (key, vector, 0) for key, vector in enumerate(rng.permutation(vectors).tolist())
    ]

    with caplog.at_level("INFO", "traitlens"):
        groups = embedding_groups(
            create_small_dataframe(spark, rows, SCHEMA), tile_vectors=32
        )

    assert_rows(groups, expected_groups(rows))
    n_tiles, n_pairs = caplog.records[-1].args
    assert n_pairs < 0.25 * n_tiles * (n_tiles + 1) / 2


def test_typical_tile_size_separates_clusters():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 64)).repeat(4_096, axis=0)
    vectors = rng.permutation(vectors + rng.normal(size=vectors.shape) * 0.3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    points = tiling.leading_coordinates(vectors)
    cells = tiling.assign_nearest_pivots(
        points, tiling.choose_pivots(points[:2_560], 640)
    )
    tiles = np.array_split(vectors[cells.argsort()], 77)
    serialized = pa.array(
        [tiling.Bounds.of_directions(tile).enclosing() for tile in tiles]
    )

    bounds = tiling.Bounds.from_lists(serialized)
    assert bounds.may_link(bounds, 0.93).mean() < 0.15


# Pruning relies on the bounding box in low dimensions and on the bounding cone in high dimensions.
@pytest.mark.parametrize(("dimensions", "spread"), [(3, 0.1), (8, 0.3), (200, 0.3)])
def test_bounds_prune_distant_tiles_without_false_negatives(dimensions, spread):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(40, 20, dimensions)) * spread
    tiles = rng.normal(size=(40, 1, dimensions)) + noise
    tiles /= np.linalg.norm(tiles, axis=2, keepdims=True)
    max_cosine = np.einsum("aik,bjk->abij", tiles, tiles).max(axis=(2, 3))

    serialized = pa.array(
        [tiling.Bounds.of_directions(tile).enclosing() for tile in tiles]
    )
    bounds = tiling.Bounds.from_lists(serialized)
    parent = tiling.Bounds.from_lists(
        pa.array([tiling.Bounds.from_lists(serialized[:2]).enclosing()])
    )

    for threshold in (-1, 0, 0.5, 0.93, 0.999):
        assert bounds.may_link(bounds, threshold)[max_cosine >= threshold].all()
        assert parent.may_link(bounds, threshold)[
            0, max_cosine[:2].max(axis=0) >= threshold
        ].all()
    assert bounds.may_link(bounds, 0.93).mean() < 0.3


def test_threshold_is_inclusive_and_nan_never_matches(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.0 - 1e-12], 0)]
    rows += [(4, [1.0, math.nan], 0), (5, [1.0, math.nan], 0)]

    groups = embedding_groups(
        spark.createDataFrame(rows, SCHEMA), threshold=0.6, tile_vectors=1
    )

    singletons = [(key, 0, key, True) for key in (3, 4, 5)]
    assert_rows(groups, [(1, 1, 1, True), (2, 1, 1, False), *singletons])


def test_principal_axes_are_orthonormal_and_sorted_by_variance(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 3)) * [1, 10, 3]

    axes = principal_axes(
        create_small_dataframe(spark, zip(vectors.tolist()), "vector array<double>")
    )

    assert axes.T @ axes == pytest.approx(np.eye(3))
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_groups(create_documents_df(spark, [], SCHEMA)), [])


def test_job_matches_reference_on_sample(large_sample):
    rows = read_table_rows(large_sample, "embeddings", "vec_id", "embedding", "label")

    assert_rows(large_sample.run(jobs.group_similar_embeddings), expected_groups(rows))
