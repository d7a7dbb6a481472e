"""Test approximate aggregations, calibration and clustering against exact and brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.comparison import run_sql
from textscore.operators.calibration import fit_temperature
from textscore.operators.corpus import prepare_posts
from textscore.operators.frames import create_small_df
from textscore.operators.metrics import labeled_predictions, quality
from textscore.operators.sketches import frequent_terms
from textscore.operators.terms import Analyzer
from textscore.operators.themes import NO_THEME, ThemeConfig, find_themes
from textscore.plans import (
    evaluation,
    insights,
    insights_sql,
    logs,
    logs_sql,
    streams,
    streams_sql,
)
from textscore.plans.shared_sql import SHARED_CTES
from textscore.sources.dataset import Dataset


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, sql",
    [
        (insights.approx_distinct_terms, insights_sql.EXACT_DISTINCT_TERMS),
        (streams.stream_approx_distinct_messages, streams_sql.EXACT_DISTINCT_MESSAGES),
    ],
    ids=["terms", "messages"],
)
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, query, sql):
    estimated = sorted(query(spark, data_dir).collect())
    exact = sorted(run_sql(sql, data_dir)[1])
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05) for row in exact
    ]


def test_frequent_terms_are_within_error_bounds(spark, data_dir):
    exact = dict(run_sql(logs_sql.EXACT_TERM_COUNTS, data_dir)[1])
    total = sum(exact.values())
    rows = logs.approx_frequent_terms(spark, data_dir).collect()
    assert {term for term, count in exact.items() if count >= 0.001 * total} <= {
        row.term for row in rows
    }
    for term, estimate, n_total in rows:
        assert n_total == total and exact[term] >= 0.0005 * total >= abs(
            estimate - exact[term]
        )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_id_expr = (
        "CASE WHEN id % 1000 = 0 THEN 0 WHEN id % 2500 = 1 THEN 1 ELSE id END"
    )
    texts_df = spark.range(0, 400_000, 1, 5).selectExpr(
        f"translate(string({term_id_expr}), '0123456789', 'abcdefghij') AS text"
    )
    ((term, estimate, n_total),) = frequent_terms(texts_df, Analyzer.of([])).collect()
    assert (term, n_total) == ("a", 400_000) and abs(estimate - 400) <= 0.0005 * n_total


def assert_quantiles(estimates, values, levels, rank_error):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, level in zip(estimates, levels, strict=True):
        assert estimate in values
        assert (
            np.mean(values <= estimate) >= level - rank_error
            and np.mean(values < estimate) <= level + rank_error
        )


def test_confidence_quantiles(spark, data_dir):
    scores_by_group = defaultdict(list)
    _, scores = run_sql(
        f"{SHARED_CTES} SELECT logged_at::DATE, sentiment, score FROM ok_scores",
        data_dir,
    )
    for day, sentiment, score in scores:
        scores_by_group[day, sentiment].append(score)
    rows = logs.approx_confidence_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_scores for row in rows} == {
        group: len(scores) for group, scores in scores_by_group.items()
    }
    for row in rows:
        assert_quantiles(row[3:], scores_by_group[row[:2]], [0.1, 0.5, 0.9], 0.01)


def test_latency_percentiles(spark, data_dir):
    latencies_by_day = defaultdict(list)
    for *_, published_at, _, latency in run_sql(logs_sql.SCORING_LATENCY, data_dir)[1]:
        latencies_by_day[published_at.date()].append(latency)
    rows = logs.approx_latency_percentiles(spark, data_dir).collect()
    assert {row.log_day: row.n_events for row in rows} == {
        day: len(latencies) for day, latencies in latencies_by_day.items()
    }
    for row in rows:
        non_null_latencies = [
            latency for latency in latencies_by_day[row.log_day] if latency is not None
        ]
        assert row.n_answered == len(non_null_latencies)
        assert_quantiles(row[3:], non_null_latencies, [0.5, 0.95, 0.99], 0.002)


def test_fitted_temperature_minimizes_log_loss(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    rows = labeled_predictions(
        prepare_posts(dataset.table("validation_posts")), dataset.model
    ).collect()
    margins = np.array([row.margins for row in rows])
    label_margins = np.array([row.margins[row.label_index] for row in rows])

    def log_loss(temperature):
        return np.mean(
            np.logaddexp.reduce(margins / temperature, axis=1)
            - label_margins / temperature
        )

    n_rows, temperature, loss_before, loss_after = evaluation.calibrate_confidence(
        spark, sample_dir
    ).first()
    assert (n_rows, loss_before, loss_after) == pytest.approx(
        (len(rows), log_loss(1), log_loss(temperature)), rel=1e-9
    )
    assert log_loss(temperature) < min(
        log_loss(temperature * 0.99999), log_loss(temperature * 1.00001)
    )


@pytest.mark.parametrize(
    "rows, temperature",
    [
        ([([3.0, 3.0], 0)], 1.0),
        ([([5000.0, 0.0], 0)], 0.05),
        ([([5000.0, 0.0], 1)], 20.0),
        ([([10.0, 0.0], 0)] * 3 + [([10.0, 0.0], 1)], 10 / np.log(3)),
    ],
)
def test_fit_temperature_handles_edge_cases(spark, rows, temperature):
    calibration = fit_temperature(
        create_small_df(spark, rows, "margins array<double>, label_index int")
    )
    assert calibration.temperature == pytest.approx(temperature, rel=1e-9)
    assert calibration.loss_after <= calibration.loss_before < np.inf


def test_temperature_is_null_for_empty_input(spark, empty_dir):
    assert evaluation.calibrate_confidence(spark, empty_dir).collect() == [
        (0, None, None, None)
    ]


def test_quality_metrics_match_mllib(spark):
    pairs = [
        (0.0, 0.0),
        (0.0, 0.0),
        (0.0, 1.0),
        (1.0, 1.0),
        (1.0, 0.0),
        (2.0, 1.0),
        (1.0, 3.0),
    ]
    predictions_df = create_small_df(spark, pairs, "target double, predicted double")
    evaluator = MulticlassClassificationEvaluator(
        labelCol="target", predictionCol="predicted"
    )
    expected = [
        evaluator.setMetricName(metric).evaluate(predictions_df)
        for metric in ("accuracy", "f1")
    ]
    assert tuple(quality(predictions_df).first()) == pytest.approx((7, *expected))


def test_themes_separate_synthetic_topics(spark, odd):
    texts = (
        ["bad battery drains"] * 9
        + ["bad parcel late"] * 6
        + ["bad"]
        + ["good parcel"] * 4
    )
    messages_df = create_small_df(
        spark, list(enumerate(texts)), "id bigint, text string"
    )
    themes_df = find_themes(messages_df, odd.model, "Negative", ThemeConfig(n_themes=2))
    themes_by_terms = {row.typical_terms: row for row in themes_df.collect()}
    assert {terms: row.n_messages for terms, row in themes_by_terms.items()} == {
        "battery, drains": 9,
        "late, parcel": 6,
        None: 1,
    }
    assert themes_by_terms[None].theme_no == NO_THEME


def test_themes_do_not_truncate_large_vocabulary(spark, odd):
    texts_df = spark.range(9000).selectExpr(
        "id", "'bad x' || translate(id % 3000, '0123456789', 'abcdefghij') AS text"
    )
    themes = find_themes(
        texts_df, odd.model, "Negative", ThemeConfig(n_themes=2)
    ).collect()
    assert sum(row.n_messages for row in themes if row.theme_no != NO_THEME) == 9000


def test_themes_cover_every_negative_message(spark, data_dir):
    n_negative = sum(
        label == "Negative"
        for _, label, _ in run_sql(insights_sql.PREDICT_MESSAGES, data_dir)[1]
    )
    assert (
        sum(
            row.n_messages
            for row in insights.negative_message_themes(spark, data_dir).collect()
        )
        == n_negative
    )
