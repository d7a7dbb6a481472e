"""Joins and merges of decoded score events with stored messages. Events may be heavily skewed by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore import schemas
from textscore.folders import materialize
from textscore.operators.events import LOG_ORDER, UNKNOWN_ID, decode_scores, is_ok
from textscore.operators.messages import patch_processed_data
from textscore.operators.ordering import SlicedRows
from textscore.operators.salting import SALT_COL, HotKeys, sample_for_salting


def score_event() -> Column:
    """Pack a score event into a struct that sorts in log order, so that ``max`` returns the latest event."""
    return F.struct(*LOG_ORDER, "sentiment", "score")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score and its log position for each id, regardless of arrival order."""
    return (
        scores.groupBy("id")
        .agg(F.max(score_event()).alias("winner"))
        .select("id", "winner.*")
    )


def score_conflicts(scores: DataFrame) -> DataFrame:
    """Return the latest score, event count and distinct label count for each id."""
    per_label = scores.groupBy("id", "sentiment").agg(
        F.max(score_event()).alias("winner"), F.count("*").alias("n")
    )
    per_id = per_label.groupBy("id").agg(
        F.max("winner").alias("winner"),
        F.sum("n").alias("n_events"),
        F.count("*").alias("n_labels"),
    )
    return per_id.select(
        "id",
        "winner.sentiment",
        "winner.score",
        "winner.logged_at",
        "n_events",
        "n_labels",
    )


def match_scores(scores: DataFrame, messages: DataFrame) -> DataFrame:
    """Inner join scores to messages, adding ``source``, ``ingested_at``, ``seq_no`` and ``previous_sentiment``."""
    message_metadata = messages.select(
        "id", F.col("raw_data.source").alias("source"), "ingested_at"
    )
    matched = SlicedRows.of(
        materialize(scores), ["id"], LOG_ORDER, carry=["sentiment"]
    ).join(message_metadata)
    history = matched.with_previous("sentiment").with_row_number("seq_no").to_frame()
    return history.select(
        *scores.columns, "source", "ingested_at", "seq_no", "previous_sentiment"
    )


def find_hot_score_ids(records: DataFrame) -> HotKeys:
    """Detect hot ids in a score log by decoding a small sample."""
    return HotKeys.among(
        decode_scores(sample_for_salting(records, records.count())), "id"
    )


def _join_stored_messages(
    scores: DataFrame, messages: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    return hot_keys.split(scores, "partition_no", "log_offset").join(
        hot_keys.copied(messages), ["id", SALT_COL], how
    )


def orphan_scores(
    scores: DataFrame, messages: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the scores with no matching message id."""
    return _join_stored_messages(
        scores, messages.select("id"), hot_keys, "left_anti"
    ).select(*scores.columns)


def flag_unknown_ids(
    decoded: DataFrame, messages: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Set ``status`` to ``unknown_id`` for valid decoded score records with no matching message id."""
    joined = _join_stored_messages(
        decoded, messages.select("id", F.lit(True).alias("is_stored")), hot_keys, "left"
    )
    status = F.when(is_ok() & F.col("is_stored").isNull(), UNKNOWN_ID).otherwise(
        F.col("status")
    )
    return joined.withColumn("status", status).select(*decoded.columns)


def with_no_score_position(messages: DataFrame) -> DataFrame:
    """Set ``score_position`` to null, so that any score event counts as newer."""
    return messages.withColumn("score_position", F.lit(None).cast(schemas.LOG_POSITION))


def apply_scores(messages: DataFrame, scores: DataFrame) -> DataFrame:
    """Merge the latest score per id into messages (update only). ``updated`` flags the messages that received one."""
    merged = apply_newer_scores(with_no_score_position(messages), scores)
    return merged.select(
        *messages.columns, F.col("score_position").isNotNull().alias("updated")
    )


def apply_newer_scores(messages: DataFrame, scores: DataFrame) -> DataFrame:
    """Update each message with its latest score if that is later in the log than the message's ``score_position``.

    Scores are deduplicated by id before the join to avoid skew.
    """
    latest = latest_scores(scores).select(
        "id", F.struct(*LOG_ORDER).alias("position"), "sentiment", "score"
    )
    latest_position = F.greatest("score_position", "position")
    is_newer = ~latest_position.eqNullSafe(F.col("score_position"))
    merged = patch_processed_data(
        messages.join(latest, "id", "left"),
        is_newer,
        F.col("sentiment"),
        F.col("score"),
    )
    return merged.withColumn("score_position", latest_position).select(
        *messages.columns
    )
