"""Queries that inspect the message and score logs and diagnose delivery failures."""

from pyspark.sql import DataFrame, SparkSession

from textscore.operators import delivery, events, scores, sketches
from textscore.sources.dataset import Dataset


def _scores(data: Dataset) -> DataFrame:
    return events.valid_scores(data.spread("score_events"))


def _events(data: Dataset) -> DataFrame:
    return events.messages_with_valid_ids(data.spread("message_events"))


def decode_message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message record into an id, text, timestamp and validation status."""
    decoded = events.decode_messages(Dataset(spark, data_dir).spread("message_events"))
    return decoded.select(
        "partition_no", "log_offset", "status", "tweet_id", "text", "event_timestamp"
    )


def decode_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each score record into a validated id, normalized label, score and validation status."""
    decoded = events.decode_scores(Dataset(spark, data_dir).spread("score_events"))
    return decoded.select(
        "partition_no", "log_offset", "status", "id", "sentiment", "score"
    )


def match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join score events to stored messages, adding each score's sequence number and the previous label."""
    data = Dataset(spark, data_dir)
    return scores.match_scores(_scores(data), data.table("stored_messages"))


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score events that have a valid id but no matching stored message."""
    data = Dataset(spark, data_dir)
    hot_ids = scores.find_hot_score_ids(data.table("score_events"))
    return scores.orphan_scores(_scores(data), data.table("stored_messages"), hot_ids)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each id, with event and distinct label counts to identify conflicts."""
    return scores.score_conflicts(_scores(Dataset(spark, data_dir)))


def reconcile_message_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ids across the message table and both logs, reporting the stage where delivery stopped."""
    data = Dataset(spark, data_dir)
    return delivery.reconcile_delivery(
        data.spread("stored_messages"), _events(data), _scores(data)
    )


def reused_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored messages whose id was published with different text, so their score may have been overwritten."""
    data = Dataset(spark, data_dir)
    return delivery.find_reused_ids(data.table("stored_messages"), _events(data))


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from publishing to scoring for each message event."""
    data = Dataset(spark, data_dir)
    return delivery.scoring_latency(_events(data), _scores(data))


def scoring_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of message events awaiting a score, to show outages and recovery."""
    return delivery.backlog_by_hour(scoring_latency(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail scoring latency per day."""
    return sketches.latency_percentiles(scoring_latency(spark, data_dir))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each log, which stream readers skip silently."""
    data = Dataset(spark, data_dir)
    return delivery.find_offset_gaps(
        {name: data.table(name) for name in ("message_events", "score_events")}
    )


def event_time_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event-time lateness by day and by the timestamp unit that producers used."""
    return delivery.lateness_by_day(
        events.valid_messages(Dataset(spark, data_dir).spread("message_events"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for terms that make up at least 0.1% of term occurrences in the message log."""
    data = Dataset(spark, data_dir)
    return sketches.frequent_terms(
        events.valid_messages(data.spread("message_events")), data.analyzer
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per day and label."""
    return sketches.confidence_quantiles(_scores(Dataset(spark, data_dir)))
