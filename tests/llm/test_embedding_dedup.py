import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import embedding_dedup, queries
from quotelake.llm.embedding_dedup import cluster_embeddings, max_sketch_distance
from quotelake.operators.frames import create_local_dataframe
from tests.building import INF, NAN, find_connected_components, values

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def table(spark, matrix, labels):
    return create_local_dataframe(
        spark,
        zip(range(len(matrix)), matrix.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )


def links_by_brute_force(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = np.einsum("ik,jk->ij", unit_vectors, unit_vectors) >= 0.93
    return (
        is_similar
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def groups_by_brute_force(matrix, labels):
    adjacency = links_by_brute_force(matrix, labels)
    roots = np.full(len(matrix), -1)
    for row in range(len(matrix)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return [
        (row, adjacency[row].sum(), root, row == root) for row, root in enumerate(roots)
    ]


def count_mismatched_rows(clusters, matrix, labels):
    return sum(
        row != expected
        for row, expected in zip(
            values(clusters), groups_by_brute_force(matrix, labels), strict=True
        )
    )


def make_vectors_at_cosine(matrix, cosine, rng):
    """Return a random vector for each row with exactly the given cosine similarity to that row."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    orthogonal = rng.normal(size=matrix.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1200, 32))
    matrix = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:400], 0.9301, rng),
            make_vectors_at_cosine(base[400:800], 0.9299, rng),
        ]
    )
    labels = np.zeros(len(matrix), int)
    actual = np.array(
        values(
            cluster_embeddings(table(spark, matrix, labels), window=32),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    expected = links_by_brute_force(matrix, labels).sum(axis=1)
    assert expected.sum() == 800
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


@pytest.mark.parametrize(("unrelated", "window"), [(1000, 32), (3000, 16)])
def test_finds_pairs_in_anisotropic_embeddings(spark, unrelated, window):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(unrelated, 63))
    residuals = np.vstack(
        [
            base / np.linalg.norm(base, axis=1, keepdims=True),
            make_vectors_at_cosine(base[:400], 0.675, rng),
        ]
    )
    # Cosine similarity is about 0.8 for unrelated vectors and 0.935 for near-duplicate pairs.
    matrix = np.column_stack(
        [np.full(len(residuals), np.sqrt(0.8)), np.sqrt(0.2) * residuals]
    )
    labels = np.zeros(len(matrix), int)
    actual = np.array(
        values(
            cluster_embeddings(table(spark, matrix, labels), window=window),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    expected = links_by_brute_force(matrix, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_link_counts_are_exact_for_clusters_much_larger_than_window(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(3, 24))
    cluster_specs = zip(centroids, (0.999, 0.982, 0.965), strict=True)
    clusters = [
        make_vectors_at_cosine(np.tile(centroid, (250, 1)), cosine, rng)
        for centroid, cosine in cluster_specs
    ]
    matrix = np.vstack([rng.normal(size=(200, 24)), *clusters, *[clusters[1][:5]] * 20])
    labels = (np.arange(len(matrix)) % 10 == 0).astype(int)
    adjacency = links_by_brute_force(matrix, labels)
    roots = find_connected_components(len(matrix), np.argwhere(np.triu(adjacency)))
    expected = [
        (row, adjacency[row].sum(), root, row == root) for row, root in enumerate(roots)
    ]
    assert (
        values(cluster_embeddings(table(spark, matrix, labels), window=16, passes=40))
        == expected
    )


def test_finds_all_links_for_border_points_of_large_cluster(spark):
    rng = np.random.default_rng(5)
    centroid = rng.normal(size=(1, 64))
    core = make_vectors_at_cosine(np.tile(centroid, (4800, 1)), 0.99, rng)
    border = make_vectors_at_cosine(
        np.tile(centroid, (200, 1)), rng.uniform(0.90, 0.93, (200, 1)), rng
    )
    matrix = np.vstack(
        [
            border,
            core,
            make_vectors_at_cosine(border[:50], 0.94, rng),
            rng.normal(size=(500, 64)),
        ]
    )
    labels = np.zeros(len(matrix), int)
    assert (
        count_mismatched_rows(
            cluster_embeddings(table(spark, matrix, labels), window=24, passes=20),
            matrix,
            labels,
        )
        == 0
    )


def test_cross_cluster_and_ring_links_are_counted_once(spark):
    rng = np.random.default_rng(6)
    angles = np.linspace(0, 2 * np.pi, 120, endpoint=False)
    base = rng.normal(size=(1, 32))
    clusters = [
        make_vectors_at_cosine(np.tile(centroid, (500, 1)), 0.99, rng)
        for centroid in (base, make_vectors_at_cosine(base, 0.9, rng))
    ]
    ring = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    matrix = np.vstack([*clusters, ring, clusters[0][:9]])
    labels = np.repeat([0, 1, 0], [1000, 120, 9])
    assert (
        count_mismatched_rows(
            cluster_embeddings(table(spark, matrix, labels), window=16, passes=4),
            matrix,
            labels,
        )
        == 0
    )


def test_sequential_and_parallel_passes_find_same_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    matrix = np.vstack([base, make_vectors_at_cosine(base, 0.935, rng)])
    vectors = table(spark, matrix, np.zeros(len(matrix), int))
    parallel_result = values(cluster_embeddings(vectors, window=16, passes=3))
    assert (
        values(
            cluster_embeddings(
                vectors, window=16, passes=3, numbers_at_once=2 * matrix.size
            )
        )
        == parallel_result
    )
    # Three passes are too few for full recall, so a different set of passes would miss different pairs.
    assert 0 < sum(n_links == 0 for _, n_links, _, _ in parallel_result) < 200


@pytest.mark.parametrize("threshold", [0.5, 0.93, 0.999, 1.0])
def test_max_sketch_distance_is_tight_bound_for_similar_pairs(threshold):
    hamming_distances = np.random.default_rng(3).binomial(
        256, np.arccos(threshold) / np.pi, 1_000_000
    )
    assert (hamming_distances > max_sketch_distance(threshold)).sum() <= 4
    assert max_sketch_distance(threshold) <= hamming_distances.max() + 3


def test_only_candidate_vectors_are_compared(spark, monkeypatch):
    rng = np.random.default_rng(4)
    compared_points = set()
    original_verify = embedding_dedup._verified_pairs

    def record_and_verify(candidates, *args):
        compared_points.update(values(candidates, "point"))
        return original_verify(candidates, *args)

    monkeypatch.setattr(embedding_dedup, "_verified_pairs", record_and_verify)
    base = rng.normal(size=(1000, 128))
    matrix = np.vstack([base, make_vectors_at_cosine(base[:10], 0.99, rng)])
    clusters = cluster_embeddings(
        table(spark, matrix, np.zeros(len(matrix), int)), window=32
    )
    assert values(clusters.filter("NOT kept"), "vec_id", "component_id") == [
        (1000 + row, row) for row in range(10)
    ]
    assert len(compared_points) == 20


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 0.0]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, -0.0], 1),
        (None, [1e-300, 1e-302], 1),
    ]
    conflicting_columns = {name: F.lit("x") for name in ("point", "n_links", "digest")}
    vectors = create_local_dataframe(spark, rows + linked_rows, SCHEMA).withColumns(
        conflicting_columns
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected = [
        (None, 3, 30, False),
        *singletons,
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
    ]
    assert values(cluster_embeddings(vectors)) == expected
    assert cluster_embeddings(vectors.limit(0)).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    ids, vectors, labels = zip(
        *values(spark.read.parquet(f"{small_data}/embeddings.parquet")), strict=True
    )
    link_counts = links_by_brute_force(np.array(vectors), np.array(labels)).sum(axis=1)
    assert values(
        queries.embedding_dedup(spark, small_data), "vec_id", "n_links"
    ) == list(zip(ids, link_counts, strict=True))
