"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderhouse.llm.collision_counting import CollisionTest
from orderhouse.llm.embeddings import cluster_embeddings
from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows, rows_of


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, ids, vectors):
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    df = spark.createDataFrame(
        pa.table({"vec_id": pa.array(ids), "embedding": embeddings})
    )
    return df.withColumns(
        dict.fromkeys(["node", "copies", "kept", "value"], F.lit("other"))
    )


def test_degrees_and_components_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(400, 48)))
    cluster = sample_vectors_at_cosine(np.repeat(base[:1], 400, axis=0), 0.976, rng)
    near_threshold = [
        sample_vectors_at_cosine(base[:150], cosine, rng) for cosine in (0.96, 0.9499)
    ]
    vectors = np.vstack([base, cluster, *near_threshold, base[:50], 3 * base[40:90]])
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = make_embeddings_df(spark, range(len(vectors)), vectors)
    actual = rows_of(cluster_embeddings(df, recall=1 - 1e-7, cell_rows=100))
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in components.items()
    ]


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(3_000, 64)))
    df = make_embeddings_df(
        spark,
        range(6_000),
        np.vstack([base, sample_vectors_at_cosine(base, 0.9501, rng)]),
    )
    degrees = [count for (count,) in rows_of(cluster_embeddings(df), "n_links")]
    assert max(degrees) == 1 and sum(degrees) >= 0.995 * 6_000


def test_collision_test_has_low_false_positive_rate():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(1_000, 64)))
    blocks = CollisionTest.calibrated(0.95, 32, 0.0005).candidates(
        vectors[:500], vectors[500:], seed=0
    )
    assert sum(candidate_mask.sum() for _, candidate_mask in blocks) < 0.001 * 500**2


def test_clusters_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid = {
        20: [1e300, 1e300],
        21: [1e-300, 1e-300],
        22: [1.0, 1.0, 0.0],
        23: [-1.0, -1.0],
    }
    ids = [*range(len(invalid)), *valid, 23, None, None]
    vectors = [*invalid, *valid.values(), valid[23], [2.0, 2.0], [5.0]]
    expected = [(n, 0, n, True) for n in [*range(len(invalid)), 22, None]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(23, 1, 23, True)] * 2
    assert_same_rows(
        rows_of(cluster_embeddings(make_embeddings_df(spark, ids, vectors))), expected
    )
