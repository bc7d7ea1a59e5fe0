import math

import numpy as np
import pytest

from parcelbook.llm.neighbours import PartitionIndex
from parcelbook.llm.queries import nearest_embeddings
from parcelbook.llm.routing import partition_graph, build_knn_graph
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, read_rows, write_tables


def cosine_similarity(left, right):
    return math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)


def brute_force_knn(vectors, query_ids, k=5):
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def recall(actual, ground_truth):
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=count)]
    return (centres + rng.normal(0, 0.4, (count, 16))).astype("f")


def test_recall_and_exact_scores_on_sample_data(spark, sample):
    vectors = dict(read_rows(sample, "embeddings"))
    neighbours = nearest_embeddings(spark, sample).collect()
    assert (
        len(neighbours) == 50
        and recall(neighbours, brute_force_knn(vectors, range(0, 500, 50))) >= 0.9
    )
    exact_scores = [
        cosine_similarity(vectors[row.query_id], vectors[row.vec_id])
        for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(exact_scores, abs=1e-14)


def test_clustered_vectors_need_few_probes_for_held_out_queries(spark, tmp_path):
    vectors = dict(enumerate(make_clustered_vectors(3000).tolist()))
    embeddings_df = make_df(spark, vectors.items(), "embeddings")
    PartitionIndex.build(embeddings_df, str(tmp_path), parts=24, sample_rows=1500)
    index = PartitionIndex.load(spark, str(tmp_path))
    num_probes = index.probes_for(
        embeddings_df.where("vec_id % 20 = 1"), 5, recall=0.97
    )
    neighbours = index.search(
        embeddings_df.where("vec_id % 20 = 0"), 5, num_probes
    ).collect()
    assert index.sizes.sum() == 3000 and num_probes <= 4
    assert recall(neighbours, brute_force_knn(vectors, range(0, 3000, 20))) >= 0.9


def test_hierarchical_routing_scales_partitions_beyond_single_sample_limit(spark):
    vectors = dict(enumerate(make_clustered_vectors(4000).tolist()))
    embeddings_df = make_df(spark, vectors.items(), "embeddings")
    index = PartitionIndex.build(embeddings_df, parts=48, sample_rows=512)
    assert index.router.top.parts == 6 and index.router.parts >= 40
    assert index.sizes.sum() == 4000 and index.sizes.max() <= 3 * index.sizes.mean()

    num_probes = index.probes_for(
        embeddings_df.where("vec_id % 20 = 1"), 5, recall=0.97
    )
    neighbours = index.search(
        embeddings_df.where("vec_id % 20 = 0"), 5, num_probes
    ).collect()
    assert num_probes <= index.router.parts / 5
    assert recall(neighbours, brute_force_knn(vectors, range(0, 4000, 20))) >= 0.9


def test_blockwise_search_with_duplicate_vectors_matches_brute_force(spark):
    points = make_clustered_vectors(300).tolist()
    vectors = {
        vec_id: points[0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    embeddings_df = make_df(spark, vectors.items(), "embeddings")
    neighbours_df = PartitionIndex.build(embeddings_df, parts=3).search(
        embeddings_df.where("vec_id % 5 = 0"), 5, probes=3, block_rows=40
    )
    assert_same_rows(
        neighbours_df.drop("probe").collect(),
        list(brute_force_knn(vectors, range(0, 300, 5))),
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [0.0, 2.0],
        -50: [-3.0, 0.0],
        7: [0.0, -(2.0**100)],
    }
    invalid_rows = [
        (50, None),
        (100, [0.0, -0.0]),
        (150, [1.0, None]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
    ]
    invalid_rows += [
        (4, []),
        (200, [1.0, 1.0, 1.0]),
        (None, [1.0, 0.0]),
        (1, valid_vectors[1]),
        (0, [0.5, 9.0]),
    ]
    neighbours_df = nearest_embeddings(
        spark,
        write_tables(tmp_path, embeddings=[*valid_vectors.items(), *invalid_rows]),
    )
    assert_same_rows(
        neighbours_df.collect(), list(brute_force_knn(valid_vectors, [0, -50]))
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1200)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(points)
    labels = partition_graph(points, graph, 6)
    assert 180 <= np.bincount(labels).min() <= np.bincount(labels).max() <= 221
    assert (labels[graph] != labels[:, None]).mean() < 0.05
