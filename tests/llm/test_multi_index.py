import numpy as np
import pandas as pd
import pytest

from pollscope.llm import multi_index, queries
from pollscope.llm.multi_index import ProductQuantiser, build_multi_index
from pollscope.session import create_local_dataframe
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    """Return the exact top-k neighbours by dot product, summed in component order so duplicate vectors tie exactly."""
    neighbours = []
    for query_id in query_ids:
        scores = sum(
            vectors[query_id, dim] * vectors[:, dim] for dim in range(vectors.shape[1])
        )
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_quantiser_visits_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(0)
    quantiser = ProductQuantiser(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = -np.add.outer(
        quantiser.first @ query[:3], quantiser.second @ query[3:]
    ).ravel()
    assert list(quantiser.walk(query)) == list(np.argsort(distances))


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pd.read_parquet(data_dir / "sf0.1" / "embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, str(data_dir / "sf0.1"))
    )
    expected = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert 0.9 <= recall(actual, expected) < 1
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-14
    )


def test_hot_vector_is_spread_across_shards_and_ties_break_by_lowest_id(
    wide_spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(12, 9))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 9)
    )
    vectors = clustered * rng.lognormal(0, 0.5, (1500, 1))
    vectors[::3] = 3 * vectors[0]
    df = create_local_dataframe(wide_spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_multi_index(df, shard_values=9 * 100)
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        < 150
    )
    query_df = df.where("vec_id % 10 = 0")
    expected = brute_force_knn(vectors, range(0, 1500, 10), 5)
    assert collect_sorted_tuples(index.search(query_df, 5, recall=1)) == expected
    assert recall(collect_sorted_tuples(index.search(query_df, 5)), expected) >= 0.9


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (12, [1.0, 1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_local_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS cell")
    assert collect_sorted_tuples(build_multi_index(df).search(df, 20)) == [
        (10, 1, 12, 3),
        (10, 2, 11, -3),
        (11, 1, 10, -3),
        (11, 2, 12, -3),
        (12, 1, 10, 3),
        (12, 2, 11, -3),
    ]
    assert build_multi_index(df.where("vec_id < 10")).search(df, 20).count() == 0
    assert build_multi_index(df).search(df.where("false"), 20).count() == 0
