import math
import statistics

import numpy as np
import pyarrow as pa
import pytest

from gaugeway.llm import queries
from gaugeway.llm.centroids import CentroidGraph
from gaugeway.llm.neighbours import build_index, search, tune_pruning_ratio
from gaugeway.session import materialize
from tests.llm.corpus import table, with_clashing_columns
from tests.support.tables import load, collect_sorted_tuples


def embeddings(spark, pairs):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, list(pairs)
    )


def make_clustered_vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, 16)) * 3
    return (
        centres[rng.integers(60, size=count)] + rng.normal(size=(count, 16))
    ).astype(np.float32)


def brute_force_neighbours(vectors, query_ids, k=10):
    vectors = np.asarray(vectors, np.float64)
    expected = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:k]
        expected += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)
        ]
    return expected


def recall(actual, expected):
    distances = {
        (query_id, neighbour_id): distance
        for query_id, _, neighbour_id, distance in actual
    }
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        math.isclose(distances.get((q, n), exact), exact) for q, _, n, exact in expected
    )
    return statistics.fmean(
        (query_id, neighbour_id) in distances
        for query_id, _, neighbour_id, _ in expected
    )


def test_sample_neighbours_meet_recall_target(spark, large_sample_dir):
    records = sorted(
        (r["vec_id"], r["embedding"]) for r in load(large_sample_dir, "embeddings")
    )
    expected = brute_force_neighbours(
        [vector for _, vector in records], range(0, len(records), 100)
    )
    assert (
        recall(
            collect_sorted_tuples(queries.nearest_embeddings(spark, large_sample_dir)),
            expected,
        )
        >= 0.9
    )


def test_clustered_vectors_yield_balanced_posting_lists_and_few_probes(spark):
    vectors = make_clustered_vectors(20_000)
    df = materialize(embeddings(spark, enumerate(vectors)))
    index = build_index(df, max_sample=8000)
    ratio = tune_pruning_ratio(index)
    actual = collect_sorted_tuples(search(index, df.filter("vec_id % 100 = 0"), ratio))
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, len(vectors), 100)))
        >= 0.9
    )
    assert len(vectors) < index.sizes.sum() <= 3 * len(vectors)
    assert index.sizes.max() < 3 * index.sizes.mean()
    probe_counts = [
        len(index.graph.search(v, ratio, index.sizes, 11)) for v in vectors[:100]
    ]
    assert statistics.fmean(probe_counts) < len(index.sizes) / 20


def test_graph_search_selects_posting_lists_within_pruning_ratio():
    rng = np.random.default_rng(2)
    graph = CentroidGraph(rng.normal(size=(1500, 8)))
    sizes = np.ones(1500, int)
    for query in rng.normal(size=(50, 8)):
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        expected = np.argsort(distances)[: (distances <= 1.3 * distances.min()).sum()]
        assert graph.search(query, 1.3, sizes, 1).tolist() == expected.tolist()
        assert len(graph.search(query, 1.0, sizes, 70)) == 70


def test_indexes_duplicate_vectors_once_and_breaks_ties_by_lowest_id(spark):
    vectors = make_clustered_vectors(1500).round()
    vectors[::3], vectors[1:20:6] = 1, 1.5
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, replicas=1)
    assert index.sizes.sum() == len(np.unique(vectors, axis=0))
    assert index.sizes.sum() + index.copies.count() == len(vectors)
    actual = collect_sorted_tuples(
        search(index, df.filter("vec_id < 90"), 1e9, cell_size=64)
    )
    assert actual == brute_force_neighbours(vectors, range(90))


def test_duplicates_resolve_to_correct_vector_when_id_has_multiple_vectors(spark):
    index = build_index(
        embeddings(spark, [(1, [1.0]), (1, [9.0]), (2, [9.0]), (3, [2.0])])
    )
    result_df = search(index, embeddings(spark, [(3, [2.0]), (4, [2.0])]), 1e9, k=3)
    assert collect_sorted_tuples(result_df) == [
        *[(3, 1, 1, 1.0), (3, 2, 1, 7.0), (3, 3, 2, 7.0)],
        *[(4, 1, 3, 0.0), (4, 2, 1, 1.0), (4, 3, 1, 7.0)],
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    valid_rows = [(1, [0, 1]), (1, [0, 1]), (2, [3, 5]), (3, [3e38, 3e38])]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    )
    df = with_clashing_columns(embeddings_df, "vector", "list", "cell")
    index = build_index(df)
    actual = collect_sorted_tuples(search(index, df, tune_pruning_ratio(index)))
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert [row[:3] for row in actual] == expected
    assert actual[0][3] == 5.0


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, given):
    index = build_index(embeddings(spark, given))
    result_df = search(index, embeddings(spark, given), tune_pruning_ratio(index))
    assert result_df.columns == ["query_id", "rank", "id", "distance"]
    assert result_df.isEmpty()
