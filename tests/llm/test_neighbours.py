import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.llm import neighbours
from creaseline.llm.batches import map_cogroups
from creaseline.llm.neighbours import nearest_neighbours
from creaseline.llm.vector_scan import Scan
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_rows


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def points(kind, count=2400, dimensions=48):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dimensions))
    if kind == "clustered":
        vectors += 2 * rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, size=(count, 1))
    if kind == "a third copies":
        vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    "kind", ["shapeless", "clustered", "uneven lengths", "a third copies"]
)
def test_recall_against_brute_force_with_exact_scores(spark, kind):
    vectors, k = points(kind), 10
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), k, block_values=48 * 150
    )
    results = np.array(result_df.orderBy("query_id", "rank").collect()).reshape(
        240, k, 4
    )
    hits = 0
    for query_id, (_, ranks, ids, scores) in zip(
        range(0, 2400, 10), results.transpose(0, 2, 1)
    ):
        dot_products = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        dot_products[query_id] = -math.inf
        assert ranks.tolist() == list(range(1, k + 1))
        assert scores.tolist() == dot_products[ids.astype(int)].tolist()
        assert np.lexsort((ids, -scores)).tolist() == list(range(k))
        hits += np.isin(ids, np.argsort(-dot_products, kind="stable")[:k]).sum()
    assert hits / (240 * k) >= 0.9


def test_probes_additional_lists_until_k_neighbours_are_found(spark):
    df = embeddings(spark, enumerate(points("shapeless", 1000).tolist()))
    result_df = nearest_neighbours(df, df.filter("vec_id < 50"), k=150, recall=0.01)
    assert result_df.count() == 50 * 150


def test_first_column_block_prunes_most_candidates_with_high_recall():
    vectors = points("shapeless", 4000, 64)
    scan = Scan.random(64, 0.005, seed=0)
    prepared = scan.prepare(np.arange(4000), vectors)
    del prepared.blocks[1:], scan.limits[1:]
    dot_products = vectors[:100] @ vectors[100:].T
    thresholds = np.sort(dot_products)[:, -10]
    is_candidate = np.zeros(dot_products.shape, bool)
    is_candidate[scan.survivors(prepared[:100], prepared[100:], thresholds)] = True
    assert is_candidate.mean() < 0.5
    assert is_candidate[dot_products >= thresholds[:, None]].mean() > 0.99


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2**63 - 1, [3.0]),
        *[(-4, [1.0, 1.0])] * 2,
        (5, [-1.0, 0.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    df = with_conflicting_columns(df, "score", "rank")
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 1 OR vec_id BETWEEN 10 AND 20"), 5
    )
    expected = [(1, 1, -4, 3.0), (1, 2, 2**63 - 1, 3.0), (1, 3, 5, -1.0)]
    assert_rows(result_df, "query_id rank vec_id score", expected)


def test_deduplicates_neighbours_by_id(spark):
    rows = [(1, [1.0]), (2, [2.0]), (3, [3.0]), *((7, [4.0 + n]) for n in range(10))]
    df = embeddings(spark, rows)
    result_df = nearest_neighbours(df, df.filter("vec_id = 1"), k=3)
    assert_rows(
        result_df, "rank vec_id score", [(1, 7, 13.0), (2, 3, 3.0), (3, 2, 2.0)]
    )


def test_heavily_duplicated_rows_are_split_across_blocks(spark, monkeypatch):
    group_sizes = []

    def map_cogroups_spy(left, right, *args):
        group_sizes.extend(
            side.count().agg(F.max("count")).first()[0] for side in (left, right)
        )
        return map_cogroups(left, right, *args)

    monkeypatch.setattr(neighbours, "map_cogroups", map_cogroups_spy)
    df = embeddings(spark, [(1, [1.0, 2.0]), *[(5, [1.0, 1.0])] * 600])
    result_df = nearest_neighbours(df, df, block_values=2 * 100)
    assert_rows(
        result_df, "query_id rank vec_id score", [(1, 1, 5, 3.0), (5, 1, 1, 3.0)]
    )
    assert 0 < max(group_sizes) < 150


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1e-200])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )
