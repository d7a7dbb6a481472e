"""Tests for nearest-neighbour search, verified against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_clashing_columns
from textscore.llm.neighbours import (
    SearchConfig,
    find_nearest_neighbours,
    compute_recall,
)
from textscore.operators.frames import create_small_df

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, list(rows), "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def search(spark, vectors: np.ndarray, config: SearchConfig):
    df = create_vectors_df(spark, enumerate(vectors.tolist()))
    return find_nearest_neighbours(df.filter("vec_id % 20 = 0"), df, config)


def test_relaxation_of_one_is_exact_with_ties_and_unequal_norms(spark):
    vectors = np.random.default_rng(0).choice([-4.0, -2.0, -1.0, 1.0, 3.0], (900, 4))
    vectors[::3] = vectors[0]
    config = SearchConfig(k=7, relaxation=1, leaf_size=8, shard_size=300, block_size=25)
    assert sorted(search(spark, vectors, config).collect()) == brute_force_neighbours(
        vectors, 7
    )


@pytest.mark.parametrize(
    "width, spread",
    [(64, 10.0), (64, 0.3), (6, 1.0)],
    ids=["uniform", "clustered", "narrow"],
)
def test_default_recall_is_at_least_90_percent_and_drops_with_high_relaxation(
    spark, width, spread
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, width))[
        rng.integers(30, size=3000)
    ] + spread * rng.normal(size=(3000, width))
    exact = create_small_df(
        spark, brute_force_neighbours(vectors, 20), NEIGHBOURS_SCHEMA
    )
    configs = SearchConfig(), SearchConfig(relaxation=500, min_recall=0)
    default_recall, relaxed_recall = (
        compute_recall(search(spark, vectors, config), exact) for config in configs
    )
    assert default_recall >= 0.9 and relaxed_recall < default_recall


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = create_vectors_df(
        spark,
        [
            *enumerate(invalid),
            (None, [1.0, 1.0]),
            (20, [1.0, 2.0]),
            *[(21, [-3.0, 1.0])] * 2,
        ],
    )
    assert sorted(find_nearest_neighbours(df, df).collect()) == [
        (20, 1, 21, -1.0),
        (21, 1, 20, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            create_vectors_df(spark, [(0, [1.0])]), create_vectors_df(spark, [])
        ).collect()
        == []
    )
