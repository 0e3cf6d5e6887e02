"""Tests for near-duplicate embedding detection, checked against a brute-force reference."""

import math

import numpy as np

from mealmile.llm import embeddings, queries
from tests.building import create_df, read_stored_table
from tests.llm.corpora import collect_by_id, find_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_near_duplicates(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        i: (i, adjacency[i].sum(), component_id, component_id == i)
        for i, component_id in components.items()
    }


def find_near_duplicates(spark, vectors, labels, **index_options):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        *zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )
    return collect_by_id(
        embeddings.group_near_duplicate_vectors(
            vectors_df, index=embeddings.PivotIndex(**index_options)
        ),
        "vec_id",
    )


def rotate_vectors(rng, vectors, cosines):
    """Return unit vectors with exactly the given cosine similarities to `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(4000, 64))
    cosines = 0.93 + np.resize([1e-9, -1e-9], 4000)
    actual = find_near_duplicates(
        spark,
        np.vstack([originals, rotate_vectors(rng, originals, cosines)]),
        np.zeros(8000, int),
    )
    is_matched = np.array([actual[4000 + i].component_id == i for i in range(4000)])
    assert is_matched[::2].mean() >= 0.98 and not is_matched[1::2].any()
    assert sum(row.n_links for row in actual.values()) == 2 * is_matched.sum()


def test_tiled_dense_cluster_counts_each_edge_once(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=(1, 32))
    background = rng.normal(size=(500, 32))
    cluster = rotate_vectors(
        rng, centroid.repeat(300, axis=0), rng.uniform(0.993, 1, 300)
    )
    vectors = rng.permutation(
        np.vstack(
            [cluster, centroid.repeat(200, axis=0), background, 3 * background[:50]]
        )
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    assert find_near_duplicates(
        spark, vectors, labels, tile_side=50
    ) == brute_force_near_duplicates(vectors, labels)


def test_handles_edge_case_vectors(strained_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (-5, [1.0, 2.0], 1),
        (1, [1e300, 2e300], 1),
        (2, [1e-300, 2e-300], 1),
        (3, [1.0, 2.0], 2),
    ]
    rows += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [-1.0, -2.0], 1),
        (7, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (8, [1.0] * 5000, 1),
        (9, [2.0] * 5000, 1),
        (3, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    vectors_df = create_df(
        strained_spark,
        f"{VECTORS_SCHEMA}, node int, kept int",
        *((*row, 0, 0) for row in rows),
    )
    expected = {row[0]: (row[0], 0, row[0], True) for row in rows[:-1]}
    expected |= {i: (i, 2, -5, i == -5) for i in (-5, 1, 2)}
    expected |= {i: (i, 1, 8, i == 8) for i in (8, 9)}
    assert (
        collect_by_id(embeddings.group_near_duplicate_vectors(vectors_df), "vec_id")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.group_near_duplicate_vectors(
            create_df(spark, VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = read_stored_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    expected = brute_force_near_duplicates(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    assert (
        collect_by_id(queries.near_duplicate_embeddings(spark, data_dir), "vec_id")
        == expected
    )


def test_high_recall_with_max_pivots(spark, monkeypatch):
    rng = np.random.default_rng(3)
    pivots = rng.normal(size=(embeddings.PivotIndex().max_pivots, 64)).astype(
        np.float32
    )
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    monkeypatch.setattr(embeddings, "_choose_pivots", lambda *_: {64: pivots})
    originals = rng.normal(size=(4000, 64))
    near_duplicates = rotate_vectors(rng, originals, np.full(4000, 0.93 + 1e-9))
    actual = find_near_duplicates(
        spark, np.vstack([originals, near_duplicates]), np.zeros(8000, int)
    )
    recall = np.mean([actual[4000 + i].component_id == i for i in range(4000)])
    assert recall >= 0.99
