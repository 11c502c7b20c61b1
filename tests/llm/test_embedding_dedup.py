import math

import numpy as np

from fxstrata.llm import embedding_dedup
from fxstrata.llm.embedding_dedup import Hashing, find_near_duplicate_vectors
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.llm.test_jaccard import reference_components

SCHEMA = "vec_id long, embedding array<double>"


def test_links_match_brute_force_with_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    centroids = np.repeat(
        rng.normal(size=(62, 32)), [300, 40, *[3] * 20, *[1] * 40], axis=0
    )
    noise = rng.normal(size=centroids.shape) * rng.choice([0.03, 0.2], (440, 1))
    vectors = (centroids + noise) * rng.uniform(1, 9, (440, 1))
    vectors = rng.permutation(np.vstack([vectors, vectors[::9]]))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    labels = reference_components(len(vectors), np.argwhere(is_similar).tolist())

    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = find_near_duplicate_vectors(df, recall=1 - 1e-6, tile_rows=50)
    expected = [
        (i, is_similar[i].sum() - 1, label, i == label)
        for i, label in enumerate(labels)
    ]
    assert collect_by_id(result, "vec_id") == expected


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparisons(
    spark, monkeypatch
):
    vectors = 1 + np.random.default_rng(3).normal(size=(3000, 16)) * 0.02
    tile_row_counts = []
    original_compare = embedding_dedup._compared

    def compare_spy(tiles, threshold):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, threshold)

    monkeypatch.setattr(embedding_dedup, "_compared", compare_spy)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = find_near_duplicate_vectors(df, tile_rows=100)
    assert result.groupBy("n_links", "component_id").count().collect() == [
        (2999, 0, 3000)
    ]
    assert sum(tile_row_counts) == 0


def test_lsh_meets_target_recall_at_threshold_across_dataset_sizes():
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.normal(size=(3000, 64, 2))).Q
    left = bases[:, :, 0]
    right = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    for num_vectors in (10**3, 10**6, 10**10):
        hashing = Hashing.plan(num_vectors, threshold=0.95, recall=0.999)
        assert (hashing.buckets(left) == hashing.buckets(right)).any(
            axis=1
        ).mean() > 0.99
        false_positive_rate = (
            hashing.buckets(left) == hashing.buckets(bases[:, :, 1])
        ).mean()
        assert false_positive_rate < max(1000 / num_vectors, 1e-4)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, []),
        (2, [0.0, -0.0]),
        (3, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [1.0, math.nan]),
        (6, [1.0, math.inf]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (8, [1e300, 2e300]),
        (9, [1.0, 2.0, 0.0]),
        (10, [-1.0, -2.0]),
        (None, [1e-300, 2e-300]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (0, 1, 2, 3, 4, 5, 6, 9, 10)]
    duplicates = [(7, 3, 7, True), (7, 3, 7, True), (8, 3, 7, False)]
    assert collect_by_id(result, "vec_id") == [
        *sorted(singletons + duplicates),
        (None, 3, 7, False),
    ]


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
