"""Tests for the physical plan properties that determine performance at scale."""

import re
from contextlib import contextmanager

import pytest

from textscore.operators.events import decode_scores, valid_scores
from textscore.operators.key_ranges import BatchKeys
from textscore.operators.messages import flatten_messages
from textscore.operators.scores import flag_unknown_ids
from textscore.plans import evaluation, features, insights, logs, messages
from textscore.sources.dataset import Dataset


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as text, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    no_truncation_conf = {
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with settings(
        spark, no_truncation_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


# Expected counts per query: (shuffles, text cleaning steps, JSON parsing steps).
PLAN_BUDGETS = {
    features.clean_text: (0, 1, 0),
    features.tokenize_text: (0, 1, 0),
    features.fit_vocabulary: (1, 1, 0),
    features.tf_idf_features: (0, 1, 0),
    insights.predict_messages: (0, 1, 0),
    insights.class_probabilities: (0, 1, 0),
    insights.explain_predictions: (0, 1, 0),
    insights.influential_terms_by_label: (2, 1, 0),
    insights.sentiment_by_tag: (1, 1, 0),
    insights.daily_sentiment_by_entity: (1, 1, 0),
    insights.daily_sentiment_by_source: (1, 0, 1),
    insights.label_shifts_between_versions: (2, 1, 0),
    insights.cleaning_loss_by_source: (1, 1, 0),
    insights.vocabulary_coverage_by_day: (1, 1, 0),
    insights.approx_distinct_terms: (2, 1, 0),
    evaluation.compare_model_versions: (1, 1, 0),
    evaluation.most_confident_errors: (1, 1, 0),
    evaluation.roc_auc_by_label: (2, 1, 0),
    messages.validate_submissions: (0, 0, 1),
    logs.decode_message_events: (0, 0, 1),
    logs.event_time_lateness: (1, 0, 1),
    logs.latest_scores: (2, 0, 1),
    logs.lost_offset_ranges: (1, 0, 0),
    logs.reused_message_ids: (2, 0, 1),
    logs.reconcile_message_delivery: (1, 0, 3),
    logs.approx_frequent_terms: (2, 1, 1),
}


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_expensive_operations_match_plan_budget(spark, odd_dir, plan, query):
    plan_text = plan(query(spark, odd_dir))
    n_parsing_steps = sum("from_json" in line for line in plan_text.splitlines())
    assert (
        count_shuffles(plan_text),
        plan_text.count("http"),
        n_parsing_steps,
    ) == PLAN_BUDGETS[query]
    udf_names = re.findall(r"ArrowEvalPython \[(\w+)", plan_text)
    assert len(udf_names) == len(set(udf_names))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_text)


def test_scans_prune_unused_columns(spark, odd_dir, plan):
    expected_read_schema = "ReadSchema: struct<id:bigint,raw_data:struct<text:string>>"
    assert expected_read_schema in plan(insights.predict_messages(spark, odd_dir))
    assert "text:string" not in plan(insights.daily_sentiment_by_source(spark, odd_dir))
    assert "payload" not in plan(logs.lost_offset_ranges(spark, odd_dir))


def test_score_history_reuses_join_partitioning(spark, odd_dir, plan):
    plan_text = plan(logs.match_scores(spark, odd_dir))
    assert count_shuffles(plan_text[: plan_text.index("SortMergeJoin")]) == 0


def test_batch_lookup_uses_predicate_pushdown_and_broadcast_join(spark, odd, plan):
    plan_text = plan(
        flatten_messages(
            BatchKeys.of(spark.range(7, 8), "id").rows_of(odd.table("stored_messages"))
        )
    )
    assert (
        "GreaterThanOrEqual(id,7), LessThanOrEqual(id,7)" in plan_text
        and "BroadcastHashJoin" in plan_text
    )


def test_flagging_unknown_ids_does_not_shuffle_small_score_batch(odd, plan):
    decoded_df = decode_scores(odd.table("score_events"))
    batch_keys = BatchKeys.of(decoded_df, "id")
    assert (
        count_shuffles(
            plan(
                flag_unknown_ids(
                    decoded_df,
                    batch_keys.per_key(odd.table("stored_messages")),
                    batch_keys.hot(),
                )
            )
        )
        == 0
    )


def test_repartitions_only_tables_with_too_few_files(spark, sample_dir, tmp_path, plan):
    events_df = Dataset(spark, sample_dir).table("message_events")
    n_cores = spark.sparkContext.defaultParallelism
    events_df.repartition(n_cores).write.parquet(f"{tmp_path}/score_events.parquet")
    assert (
        count_shuffles(
            plan(valid_scores(Dataset(spark, str(tmp_path)).spread("score_events")))
        )
        == 0
    )
    assert count_shuffles(
        plan(Dataset(spark, sample_dir).spread("message_events"))
    ) == (n_cores > 1)
