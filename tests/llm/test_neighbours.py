import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tillflow.llm.neighbours import InvertedIndex, PermutationIndex


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(20)[:6] for _ in range(50)])
    ranks = np.full((50, 20), 12)
    np.put_along_axis(ranks, permutations, np.arange(6), axis=1)
    assert (
        InvertedIndex(permutations, 20).footrule(permutations[0]).tolist()
        == abs(ranks - ranks[0]).sum(1).tolist()
    )


def test_recall_is_at_least_90_percent_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    vectors_df = make_vectors_df(spark, enumerate(vectors))
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = index.search(queries_df, 5, shard_rows=2000).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query_id, int(neighbour_id))
        for query_id in range(0, 4000, 20)
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert len(results) == len(expected)
    recall = len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )
    assert recall >= 0.9
    assert index.recall(queries_df, 5, shard_rows=2000) == pytest.approx(recall)
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results]
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [1, 0, 0],
    ]
    rows = [
        (1, [1, 0]),
        (4, [1e300, 0]),
        (3, [1e-300, 0]),
        (2, [-1, 0]),
        (5, [0, 1]),
        (5, [0, 1]),
        (None, [1, 0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df, 9, shard_rows=3
    )
    assert {
        query_id for (query_id,) in collect_sorted_rows(neighbours_df, "query_id")
    } == {1, 2, 3, 4, 5}
    assert collect_sorted_rows(
        neighbours_df.filter("query_id = 1"), "rank", "vec_id", "score"
    ) == [*((1, 3, 1.0), (2, 4, 1.0), (3, 5, 0.0), (4, 5, 0.0), (5, 2, -1.0))]


def test_search_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(600, 0, -1)]
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 2"), 3, min_rerank=1
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 1),
        (2, 3),
        (3, 4),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        PermutationIndex.build(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(1, [1.0])]), 5)
        .isEmpty()
    )
