"""Encoding and decoding of the JSON events in the message and score logs.

A message event is ``{"tweetId": "12", "text": "...", "timestamp": 1772409766}``, keyed by its id. A score event is
``{"tweetId": "12", "sentiment": "Negative", "score": 0.73}`` and has no key. Decoding never fails: every record
gets a ``status``, so that one bad payload cannot stop a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.identifiers import parse_id
from textscore.functions.json_values import (
    to_json_object,
    parse_object_with_number,
    decode_utf8,
)
from textscore.functions.labels import normalize_sentiment
from textscore.functions.times import epoch_seconds, parse_event_time
from textscore.operators.frames import with_column_evaluated_once

OK = "ok"
MALFORMED = "malformed"
NO_TEXT = "no_text"
BAD_ID = "bad_id"
UNKNOWN_ID = "unknown_id"

# When a message has several scores, the latest in this sort order takes precedence.
LOG_ORDER = ("logged_at", "partition_no", "log_offset")


def is_ok() -> Column:
    """Return a predicate that matches valid decoded records."""
    return F.col("status") == OK


def _payload_text() -> Column:
    return decode_utf8(F.col("payload"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``no_text`` or ``malformed``), ``tweet_id``, ``text`` and ``event_timestamp``."""
    parsed = parse_object_with_number(
        _payload_text(), ["tweetId", "text"], "timestamp bigint", tolerant=True
    )
    event = F.col("event")
    fields = {
        "status": F.when(event.isNull(), MALFORMED)
        .when(event["text"].isNull(), NO_TEXT)
        .otherwise(OK),
        "tweet_id": event["tweetId"],
        "text": event["text"],
        "event_timestamp": event["timestamp"],
    }
    return (
        with_column_evaluated_once(records, "event", parsed)
        .withColumns(fields)
        .drop("event")
    )


def decode_scores(records: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_id`` or ``malformed``), ``id``, the normalised ``sentiment`` and ``score``.

    A non-numeric score makes the record malformed; a missing score defaults to 0.
    """
    parsed = parse_object_with_number(
        _payload_text(), ["tweetId", "sentiment"], "score double", tolerant=False
    )
    event = F.col("event")
    fields = {
        "status": F.when(event.isNull(), MALFORMED)
        .when(F.col("id").isNull(), BAD_ID)
        .otherwise(OK),
        "sentiment": F.when(event.isNotNull(), normalize_sentiment(event["sentiment"])),
        "score": F.when(event.isNotNull(), F.coalesce(event["score"], F.lit(0.0))),
    }
    with_id = with_column_evaluated_once(
        with_column_evaluated_once(records, "event", parsed),
        "id",
        parse_id(event["tweetId"]),
    )
    return with_id.withColumns(fields).drop("event")


def valid_messages(records: DataFrame) -> DataFrame:
    """Decode message records and keep those with a non-null text."""
    return decode_messages(records).filter(is_ok())


def written_at() -> Column:
    """Return a decoded message's event time, falling back to ``logged_at`` if it is missing or invalid."""
    return F.coalesce(parse_event_time(F.col("event_timestamp")), "logged_at")


def with_message_ids(decoded: DataFrame) -> DataFrame:
    """Parse ``tweet_id`` into ``id``. Otherwise valid records without a parsable id are marked ``bad_id``."""
    status = F.when(is_ok() & F.col("id").isNull(), BAD_ID).otherwise(F.col("status"))
    return decoded.withColumn("id", parse_id(F.col("tweet_id"))).withColumn(
        "status", status
    )


def messages_with_valid_ids(records: DataFrame) -> DataFrame:
    """Return the valid message records that have a numeric ``tweet_id``, parsed into ``id``."""
    return (
        valid_messages(records)
        .withColumn("id", parse_id(F.col("tweet_id")))
        .filter(F.col("id").isNotNull())
    )


def valid_scores(records: DataFrame) -> DataFrame:
    """Decode score records and keep those with a valid id."""
    decoded = decode_scores(records).filter(is_ok())
    return decoded.select(
        "partition_no", "log_offset", "logged_at", "id", "sentiment", "score"
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records that are not ``ok``, with their raw payload and their status as ``reason``."""
    return decoded.filter(~is_ok()).select(
        *LOG_ORDER, "payload", F.col("status").alias("reason")
    )


def to_message_events(messages: DataFrame) -> DataFrame:
    """Convert stored messages to message events: ``tweet_id, text, event_timestamp``."""
    return messages.select(
        F.col("id").cast("string").alias("tweet_id"),
        F.col("raw_data.text").alias("text"),
        epoch_seconds(F.col("ingested_at")).alias("event_timestamp"),
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Encode message events as ``message_key`` and ``payload``. Null fields are kept; a null timestamp becomes 0."""
    payload = to_json_object(
        F.col("tweet_id").alias("tweetId"),
        F.col("text"),
        F.coalesce("event_timestamp", F.lit(0)).alias("timestamp"),
        keep_nulls=True,
    )
    return events.select(
        F.col("tweet_id").alias("message_key"), payload.cast("binary").alias("payload")
    )


def to_score_events(predictions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert predictions to score events: ``tweet_id, sentiment, score``, plus any ``extra_cols``."""
    return predictions.select(
        "tweet_id", *extra_cols, F.col("predicted").alias("sentiment"), "score"
    )


def encode_scores(events: DataFrame) -> DataFrame:
    """Encode score events as an unkeyed ``payload``, omitting null fields. Extra columns are kept for the headers."""
    payload = to_json_object(
        F.col("tweet_id").alias("tweetId"),
        F.col("sentiment"),
        F.col("score"),
        keep_nulls=False,
    )
    encoded = events.withColumns(
        {"message_key": F.lit(None).cast("string"), "payload": payload.cast("binary")}
    )
    return encoded.drop("tweet_id", "sentiment", "score")


def parse_published_messages(records: DataFrame) -> DataFrame:
    """Parse records written by ``encode_messages``, adding ``tweet_id``, ``text`` and ``event_timestamp``."""
    field_mapping = {
        "tweet_id": "tweetId",
        "text": "text",
        "event_timestamp": "timestamp",
    }
    return _parse_payload(
        records, "tweetId string, text string, timestamp bigint", field_mapping
    )


def parse_published_scores(records: DataFrame) -> DataFrame:
    """Parse records written by ``encode_scores``, adding ``tweet_id``, ``sentiment`` and ``score`` as published."""
    field_mapping = {"tweet_id": "tweetId", "sentiment": "sentiment", "score": "score"}
    return _parse_payload(
        records, "tweetId string, sentiment string, score double", field_mapping
    )


def _parse_payload(
    records: DataFrame, schema: str, field_mapping: dict[str, str]
) -> DataFrame:
    decoded = records.withColumn("payload", F.col("payload").cast("string"))
    parsed = with_column_evaluated_once(
        decoded, "event", F.from_json("payload", schema)
    )
    return parsed.withColumns(
        {column: F.col("event")[field] for column, field in field_mapping.items()}
    ).drop("event")
