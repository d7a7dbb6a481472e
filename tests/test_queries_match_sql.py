"""Tests that compare every query expressible in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from textscore.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    insights,
    insights_sql,
    logs,
    logs_sql,
    messages,
    messages_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    features.read_multiline_csv: features_sql.READ_MULTILINE_CSV,
    features.prepare_corpus: features_sql.PREPARE_CORPUS,
    features.clean_text: features_sql.CLEAN_TEXT,
    features.tokenize_text: features_sql.TOKENIZE_TEXT,
    features.fit_label_index: features_sql.FIT_LABEL_INDEX,
    features.index_validation_labels: features_sql.INDEX_VALIDATION_LABELS,
    features.fit_vocabulary: features_sql.FIT_VOCABULARY,
    features.fit_idf: features_sql.FIT_IDF,
    features.tf_idf_features: features_sql.TF_IDF_FEATURES,
    evaluation.evaluate_saved_model: evaluation_sql.EVALUATE_SAVED_MODEL,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.metrics_by_entity: evaluation_sql.METRICS_BY_ENTITY,
    evaluation.confidence_reliability: evaluation_sql.CONFIDENCE_RELIABILITY,
    evaluation.roc_auc_by_label: evaluation_sql.ROC_AUC_BY_LABEL,
    evaluation.compare_model_versions: evaluation_sql.COMPARE_MODEL_VERSIONS,
    evaluation.most_confident_errors: evaluation_sql.MOST_CONFIDENT_ERRORS,
    insights.predict_messages: insights_sql.PREDICT_MESSAGES,
    insights.class_probabilities: insights_sql.CLASS_PROBABILITIES,
    insights.export_portable_model: insights_sql.EXPORT_PORTABLE_MODEL,
    insights.explain_predictions: insights_sql.EXPLAIN_PREDICTIONS,
    insights.influential_terms_by_label: insights_sql.INFLUENTIAL_TERMS_BY_LABEL,
    insights.sentiment_by_tag: insights_sql.SENTIMENT_BY_TAG,
    insights.daily_sentiment_by_source: insights_sql.DAILY_SENTIMENT_BY_SOURCE,
    insights.daily_sentiment_by_entity: insights_sql.DAILY_SENTIMENT_BY_ENTITY,
    insights.label_shifts_between_versions: insights_sql.LABEL_SHIFTS_BETWEEN_VERSIONS,
    insights.cleaning_loss_by_source: insights_sql.CLEANING_LOSS_BY_SOURCE,
    insights.vocabulary_coverage_by_day: insights_sql.VOCABULARY_COVERAGE_BY_DAY,
    insights.top_unknown_terms: insights_sql.TOP_UNKNOWN_TERMS,
    insights.daily_drift: insights_sql.DAILY_DRIFT,
    messages.list_messages: messages_sql.LIST_MESSAGES,
    messages.validate_submissions: messages_sql.VALIDATE_SUBMISSIONS,
    messages.bulk_load_submissions: messages_sql.BULK_LOAD_SUBMISSIONS,
    messages.rebuild_message_table: messages_sql.REBUILD_MESSAGE_TABLE,
    messages.backfill_unscored_messages: messages_sql.BACKFILL_UNSCORED_MESSAGES,
    messages.rescore_all_messages: messages_sql.RESCORE_ALL_MESSAGES,
    logs.decode_message_events: logs_sql.DECODE_MESSAGE_EVENTS,
    logs.decode_score_events: logs_sql.DECODE_SCORE_EVENTS,
    logs.match_scores: logs_sql.MATCH_SCORES,
    logs.orphan_scores: logs_sql.ORPHAN_SCORES,
    logs.latest_scores: logs_sql.LATEST_SCORES,
    logs.reconcile_message_delivery: logs_sql.RECONCILE_MESSAGE_DELIVERY,
    logs.reused_message_ids: logs_sql.REUSED_MESSAGE_IDS,
    logs.scoring_latency: logs_sql.SCORING_LATENCY,
    logs.scoring_backlog_by_hour: logs_sql.SCORING_BACKLOG_BY_HOUR,
    logs.lost_offset_ranges: logs_sql.LOST_OFFSET_RANGES,
    logs.event_time_lateness: logs_sql.EVENT_TIME_LATENESS,
    streams.write_back_score_stream: streams_sql.WRITE_BACK_SCORE_STREAM,
    streams.compact_message_table: streams_sql.COMPACT_MESSAGE_TABLE,
    streams.lookup_messages: streams_sql.LOOKUP_MESSAGES,
    streams.stream_hourly_sentiment: streams_sql.STREAM_HOURLY_SENTIMENT,
    streams.stream_negative_spikes: streams_sql.STREAM_NEGATIVE_SPIKES,
    streams.stream_score_once: streams_sql.STREAM_SCORE_ONCE,
    streams.stream_unanswered_events: streams_sql.STREAM_UNANSWERED_EVENTS,
    streams.stream_current_label_totals: streams_sql.STREAM_CURRENT_LABEL_TOTALS,
    streams.stream_trending_terms: streams_sql.STREAM_TRENDING_TERMS,
    streams.stream_reject_rates: streams_sql.STREAM_REJECT_RATES,
    messages.merge_score_documents: messages_sql.MERGED_SCORES,
    messages.republish_unscored_messages: messages_sql.REPUBLISHED_EVENTS,
    messages.publish_direct_events: messages_sql.DIRECT_EVENTS,
    streams.score_message_stream: streams_sql.SCORE_EVENTS_SQL,
    streams.ingest_submission_stream: streams_sql.INGESTED_SUBMISSIONS_SQL,
    streams.ingest_with_several_writers: streams_sql.MULTI_WRITER_MESSAGES_SQL,
    streams.submit_score_and_store: streams_sql.SERVED_SUBMISSIONS_SQL,
    streams.live_concurrent_services: streams_sql.STORED_AND_SERVED_MESSAGES_SQL,
}

# Columns whose serialization or value is unspecified. Each job's own tests check their invariants.
IGNORED_COLUMNS = {
    messages.merge_score_documents: ["n_members", "processed_data"],
    messages.republish_unscored_messages: ["payload"],
    messages.publish_direct_events: ["payload", "partition_no"],
    streams.score_message_stream: ["payload"],
    streams.ingest_submission_stream: ["id", "event_key"],
    streams.ingest_with_several_writers: ["id"],
    streams.submit_score_and_store: ["id"],
    streams.live_concurrent_services: ["id"],
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently, since each alone would leave most cores idle on small data."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark, data_dir),
            REFERENCE_SQL[query],
            data_dir,
            IGNORED_COLUMNS.get(query, ()),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, data, query):
    comparisons[query, data].result()
