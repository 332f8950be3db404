import numpy as np

from sitecorpus.llm import embedding_dedup, queries
from sitecorpus.llm.embedding_dedup import PassConfig, find_near_duplicates
from sitecorpus.runtime.staging import stage
from tests.llm.support import by_id, components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(noise_std: float, cluster_sizes: list[int]) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = np.repeat(
        rng.standard_normal((len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return rng.permutation(centroids + noise_std * rng.standard_normal(centroids.shape))


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def frame(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    duplicates = [(7, [1.0, 2.0], 1), (-3, [1.0, 2.0], 1), (5, [2e300, 4.01e300], 1)]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 2.0]] * 2
    singletons = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (1, [1.0, 2.0], 2),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], None),
        (4, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(6, [-1.0, -2.0], 1), (8, [1.0, 1.0], 1), (9, [1.0] * 5000, 1)]
    df = spark.createDataFrame(
        [*duplicates, *singletons, duplicates[0], (7, None, 1), (None, [1.0, 2.0], 1)],
        VECTORS_SCHEMA,
    )
    expected = {vec_id: (vec_id, 2, -3, vec_id == -3) for vec_id, _, _ in duplicates}
    expected |= {vec_id: (vec_id, 0, vec_id, True) for vec_id, _, _ in singletons}
    assert (
        by_id(
            find_near_duplicates(
                with_conflicting_columns(df, "node", "copies", "kept"),
                passes=PassConfig(count=2),
            )
        )
        == expected
    )


def test_counts_each_edge_once_in_clusters_larger_than_window_and_tile(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 64)
    vectors = make_clustered_vectors(0.02, [300, 40, 3, 2] + [1] * 100)
    vectors = np.vstack([vectors, vectors[:30]])
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = {
        node: (node, adjacency[node].sum(), component_id, node == component_id)
        for node, component_id in component_ids.items()
    }
    assert by_id(find_near_duplicates(frame(spark, vectors))) == expected


def test_recall_at_similarity_threshold(spark):
    vectors = make_clustered_vectors(0.14, [400] + [2] * 1500)
    exact_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    result = by_id(find_near_duplicates(frame(spark, vectors)))
    degrees = np.array([result[node].n_links for node in range(len(vectors))])
    assert (
        exact_degrees.sum() > 1000
        and (degrees <= exact_degrees).all()
        and degrees.sum() >= 0.98 * exact_degrees.sum()
    )


def test_anisotropic_vectors_have_bounded_windows_and_high_recall(spark):
    rng = np.random.default_rng(1)
    passes = PassConfig(max_window=64)
    vectors = rng.standard_normal((5000, 32)) + 1.55
    vectors = np.vstack(
        [vectors, vectors[:600] + 0.33 * rng.standard_normal((600, 32))]
    )
    staged_vectors = stage(
        frame(spark, vectors).selectExpr(
            "vec_id AS node", "embedding", "label", "32 AS dimensions"
        )
    )
    widths_expr = (
        "explode(zip_with(positions, lasts, (position, last) -> last - position))"
    )
    assert (
        16
        < embedding_dedup._compute_windows(staged_vectors, passes)
        .selectExpr(widths_expr)
        .groupBy()
        .max()
        .first()[0]
        < 64
    )

    exact_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    result = by_id(find_near_duplicates(frame(spark, vectors), passes=passes))
    degrees = np.array([result[node].n_links for node in range(len(vectors))])
    assert (
        exact_degrees.sum() > 600
        and (degrees <= exact_degrees).all()
        and degrees.sum() >= 0.95 * exact_degrees.sum()
    )


def test_similar_vectors_query_on_sample_data(spark, large_sample):
    rows = sorted(large_sample["embeddings"], key=lambda row: row.vec_id)
    ids, labels = np.array([(row.vec_id, row.label) for row in rows]).T
    adjacency = exact_adjacency_matrix(np.array([row.embedding for row in rows])) & (
        labels[:, None] == labels
    )
    component_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = {
        node: (node, degree, component_ids[node], component_ids[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1))
    }
    assert by_id(queries.similar_vectors(spark, large_sample.folder)) == expected


def test_empty_input(spark):
    assert (
        find_near_duplicates(
            spark.createDataFrame([], VECTORS_SCHEMA), passes=PassConfig(count=1)
        ).collect()
        == []
    )
