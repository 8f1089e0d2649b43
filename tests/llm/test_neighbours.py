"""Tests for k-means tree nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from skygauge.llm.kmeans_tree import KMeansTree
from skygauge.llm.neighbours import build_index, nearest_neighbours
from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def make_vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def test_query_visits_nearest_cluster_first_and_every_leaf_once():
    rng = np.random.default_rng(0)
    points = np.repeat(np.eye(16), 100, axis=0) + rng.normal(0, 0.02, (1600, 16))
    tree = KMeansTree(points, branching=4, leaf_size=25)
    visit_order = list(tree.visits(points[0]))
    assert sorted(visit_order) == list(range(tree.n_leaves))
    assert set(tree.leaves_of(points[:100])) <= set(visit_order[: tree.n_leaves // 6])


def test_meets_recall_target_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    points[::3] = points[0]
    vectors = make_vectors(spark, enumerate(points.tolist()))
    index = build_index(vectors, sample_rows=1000, shard_rows=300)
    queries = vectors.where("vec_id % 10 = 0")
    results = nearest_neighbours(
        index, queries, k=10, calibration_queries=100, lane_queries=100
    )
    results = results.toPandas()

    recalls = {}
    for query_id, top_k in results.sort_values("rank").groupby("query_id"):
        scores = (points * points[query_id]).sum(axis=1)
        exact_ids = [
            n for n in np.argsort(-scores, kind="stable")[:11] if n != query_id
        ][:10]
        assert top_k["rank"].tolist() == list(range(1, 11))
        assert top_k["score"].tolist() == pytest.approx(
            scores[top_k["vec_id"]], rel=1e-12
        )
        assert top_k.equals(
            top_k.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        recalls[query_id] = top_k["vec_id"].isin(exact_ids).mean()
    assert len(recalls) == 300
    assert (
        np.mean([recall for query_id, recall in recalls.items() if query_id % 3]) >= 0.9
    )
    assert np.mean(list(recalls.values())) >= 0.9


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [2, 5]),
        (4, [-1, 0]),
        (4, [-7, 0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [9, 9])]
    vectors = with_conflicting_columns(make_vectors(spark, rows), "leaf", "score")
    results = nearest_neighbours(
        build_index(vectors), vectors.where("vec_id = 1 or vec_id > 9"), k=20
    )
    assert results.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in results.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_rows_equal(results, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = make_vectors(spark, rows)
    assert nearest_neighbours(build_index(vectors), vectors, k=3).collect() == []
