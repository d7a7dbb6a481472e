"""Tests for raking (iterative proportional fitting) to target shares, on expected and sampled token counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_texts_df, with_clashing_columns
from textscore.llm.mixing import (
    sample_mixture,
    fit_mixture,
    rake,
    compute_tempered_targets,
    with_tokens_and_topic,
)
from textscore.operators.frames import create_small_df

TARGETS = {
    "source": {"0": 0.2, "1": 0.3, "2": 0.5},
    "lang": {"en": 3, "de": 2},
    "topic": {"0": 0.4},
}


def test_matches_target_marginals_regardless_of_partitioning(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 5 < 2, 0, id % 3) AS source",
        "if(pmod(hash(id), 10) < 7 - source, 'en', 'de') AS lang",
        "nullif(pmod(hash(id, 1), 4), 3) AS topic",
        "1 + pmod(hash(id, 2), 100) AS n_tokens",
    )
    mixture = fit_mixture(docs, TARGETS, keep_share=0.25)
    result = sample_mixture(docs, mixture).toPandas()
    assert mixture.largest_gap < 1e-6
    for weight_col, tolerance in (("probability", 1e-6), ("sampled", 0.02)):
        share = result.n_tokens * result[weight_col] / (0.25 * result.n_tokens.sum())
        actual = [
            *share.groupby(result.source).sum(),
            share[result.lang == "en"].sum(),
            share[result.topic == 0].sum(),
        ]
        assert actual == pytest.approx([0.2, 0.3, 0.5, 0.6, 0.4], abs=tolerance)
    repartitioned_id_sum = (
        sample_mixture(docs.repartition(3), mixture)
        .where("sampled")
        .agg(F.sum("doc_id"))
        .first()[0]
    )
    assert repartitioned_id_sum == result.doc_id[result.sampled].sum()


def test_per_source_targets_with_high_cardinality_and_skew(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'hot', string(id)) AS source", "10 AS n_tokens"
    )
    result = sample_mixture(
        docs, fit_mixture(docs, compute_tempered_targets(docs, ["source"]))
    ).toPandas()
    small_source_prob = 1500 / (2000 + 1000**0.5)
    expected = [small_source_prob / 1000**0.5] * 1000 + [small_source_prob] * 2000
    assert [*result.sort_values("doc_id").probability] == pytest.approx(expected)


def test_distributed_raking_matches_local_raking(spark):
    sizes = {"hot": 9000, "empty": 0, None: 400} | {
        f"s{n}": 100 + n for n in range(400)
    }
    cells = [
        (source, lang, size)
        for source, size in sizes.items()
        for lang in ("en", "de", "unwanted", None)
    ]
    cells.append(("scarce", "en", 1))
    rows = [
        (n, source, lang, size * (20 + n % 3))
        for n, (source, lang, size) in enumerate(cells)
    ]
    docs = create_small_df(
        spark, rows, "doc_id bigint, source string, lang string, n_tokens bigint"
    )
    targets = {
        "lang": {"en": 0.4, "de": 0.3, "unwanted": 0, "absent": 0.1},
        **compute_tempered_targets(docs, ["source"]),
    }
    mixtures = [
        fit_mixture(docs, targets, 0.2),
        fit_mixture(docs, targets, 0.2, max_local_cells=0),
    ]
    local, distributed = (
        dict(sample_mixture(docs, mix).select("doc_id", "probability").collect())
        for mix in mixtures
    )
    assert distributed == pytest.approx(local) and (
        min(local.values()),
        max(local.values()),
    ) == (0, 1)
    assert [mix.largest_gap for mix in mixtures] == pytest.approx([0.1, 0.1])


def test_raking_preserves_odds_ratio():
    values = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    shares = [np.array([0.5, 0.5])] * 2
    a, b, c, d = rake(np.array([50.0, 10, 20, 20]), values, shares, keep_share=0.1)
    assert a * d == pytest.approx(b * c)


def test_raking_fully_samples_rare_category_and_excludes_zero_target():
    probabilities = rake(
        np.array([10.0, 100, 90]),
        [np.arange(3)],
        [np.array([0.5, 0.5, 0])],
        keep_share=0.25,
    )
    assert probabilities == pytest.approx([1, 0.4, 0])


@pytest.mark.parametrize(
    "rows, shares",
    [
        ([], {}),
        ([(1, "a", 0), (2, None, None)], {}),
        (
            [
                (1, "a", 8),
                (1, "a", 8),
                (None, "b", 4),
                (2, None, 4),
                (3, "b", None),
                (4, "c", -1),
            ],
            {"a": 0.5, "b": 0.25, None: 0.25},
        ),
    ],
    ids=["empty", "no tokens", "nulls and repeats"],
)
def test_assigns_probability_to_all_edge_case_rows(spark, rows, shares):
    docs = with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, source string, n_tokens bigint")
    )
    targets = compute_tempered_targets(docs, ["source"])
    result = sample_mixture(docs, fit_mixture(docs, targets))
    assert {
        column: dict(target_df.collect()) for column, target_df in targets.items()
    } == {"source": shares}
    assert result.columns == [*docs.columns, "probability", "sampled"]
    assert sum(
        0 <= row.probability <= 1 and row.sampled is not None
        for row in result.collect()
    ) == len(rows)


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        None,
        "",
        "a b c",
        "Gardening",
        "gardening or cooking GARDENING",
        "so " * 90_000 + "gardening",
    ]
    docs = with_clashing_columns(create_texts_df(spark, enumerate(texts)))
    rows = with_tokens_and_topic(docs, n_topics=1000).collect()
    assert [row.n_tokens for row in rows] == [0, 0, 3, 1, 4, 90_001]
    assert [row.topic for row in rows] == [None] * 3 + [rows[3].topic] * 3 and rows[
        3
    ].topic is not None
