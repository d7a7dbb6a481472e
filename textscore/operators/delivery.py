"""Delivery monitoring for the pipeline: message table -> message log -> score log -> message table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.functions.times import (
    day_of,
    parse_event_time,
    hour_start,
    millis_between,
    infer_time_unit,
)
from textscore.operators.events import LOG_ORDER
from textscore.operators.messages import with_stored_score, with_text
from textscore.operators.ordering import SlicedRows

_MINUTE_MS = 60_000
_HOUR_MS = 3_600_000


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def reconcile_delivery(
    messages: DataFrame, events: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the event counts and first incomplete pipeline stage for every id in the table or either log.

    The three inputs are unioned and aggregated instead of joined. This takes a single shuffle, and hot keys are
    partially aggregated before it.
    """
    combined = _union_all(
        with_stored_score(messages).select(
            "id", F.lit(True).alias("is_stored"), "sentiment"
        ),
        events.select("id", F.lit(True).alias("is_event")),
        scores.select("id", F.struct(*LOG_ORDER, "sentiment").alias("score")),
    )
    per_id = combined.groupBy("id").agg(
        F.count("is_stored").alias("n_stored"),
        F.count("is_event").alias("n_events"),
        F.count("score").alias("n_scores"),
        F.max("sentiment").alias("stored_sentiment"),
        F.max("score")["sentiment"].alias("latest_sentiment"),
    )
    status = (
        F.when(F.col("n_stored") == 0, "not_stored")
        .when(F.col("n_events") == 0, "not_published")
        .when(F.col("n_scores") == 0, "not_scored")
        .when(F.col("stored_sentiment").isNull(), "not_applied")
        .when(F.col("stored_sentiment") != F.col("latest_sentiment"), "stale")
        .otherwise("in_step")
    )
    return per_id.select("id", "n_events", "n_scores", status.alias("status"))


def find_reused_ids(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Find stored ids that were published with a text that differs from the stored one.

    Grouping by id and text avoids skew from ids with many texts, and aggregates duplicates before the shuffle.
    """
    combined = _union_all(
        with_text(messages).select("id", "text", F.lit(True).alias("is_own")),
        events.select("id", "text", F.lit(False).alias("is_own"), "logged_at"),
    )
    per_text = combined.groupBy("id", "text").agg(
        F.max("is_own").alias("is_own"),
        F.count("logged_at").alias("n_events"),
        F.max("logged_at").alias("last_at"),
    )
    is_mismatch = ~F.col("is_own")
    per_id = per_text.groupBy("id").agg(
        F.max("is_own").alias("is_stored"),
        F.sum("n_events").alias("n_events"),
        F.sum(F.when(is_mismatch, F.col("n_events"))).alias("n_foreign"),
        F.count_if(is_mismatch).alias("n_foreign_texts"),
        F.max(F.when(is_mismatch, F.col("last_at"))).alias("last_foreign_at"),
    )
    return per_id.filter(F.col("is_stored") & (F.col("n_foreign_texts") > 0)).drop(
        "is_stored"
    )


def scoring_latency(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Match each message event to the first score for its id at or after it, and compute the latency in milliseconds.

    This as-of join avoids building event-score pairs: it unions both logs into one timeline per id and backfills the
    score time.
    """
    timeline = _union_all(
        events.select("id", *LOG_ORDER, F.lit(False).alias("is_score")),
        scores.select("id", *LOG_ORDER, F.lit(True).alias("is_score")),
    )
    sliced = SlicedRows.of(
        materialize(timeline),
        ["id"],
        ["logged_at", "is_score", "partition_no", "log_offset"],
    )
    backfilled = sliced.with_least_ahead(
        "scored_at", F.when(F.col("is_score"), F.col("logged_at"))
    ).to_frame()
    return backfilled.filter(~F.col("is_score")).select(
        "partition_no",
        "log_offset",
        "id",
        F.col("logged_at").alias("published_at"),
        "scored_at",
        millis_between(F.col("logged_at"), F.col("scored_at")).alias("latency_ms"),
    )


def backlog_by_hour(latencies: DataFrame) -> DataFrame:
    """Return hourly published and scored counts and the end-of-hour backlog, which excludes never-scored events."""
    stack_expr = (
        "stack(2, published_at, 1, int(scored_at IS NULL), 0, scored_at, 0, 0, 1)"
    )
    count_cols = ("n_published", "n_never_scored", "n_answered")
    hourly_counts = (
        latencies.select(F.expr(stack_expr).alias("moment", *count_cols))
        .filter(F.col("moment").isNotNull())
        .groupBy(hour_start("moment").alias("hour_start"))
        .agg(*[F.sum(column).alias(column) for column in count_cols])
    )
    backlog_delta = F.col("n_published") - F.col("n_never_scored") - F.col("n_answered")
    return hourly_counts.withColumn(
        "backlog", F.sum(backlog_delta).over(Window.orderBy("hour_start"))
    )


def find_offset_gaps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find the ranges of missing offsets between consecutive records in each partition of the given logs."""
    records = _union_all(
        *[
            log.select(F.lit(name).alias("log_name"), *LOG_ORDER)
            for name, log in logs.items()
        ]
    )
    sliced = SlicedRows.of(
        records, ["log_name", "partition_no"], ["log_offset"], carry=["logged_at"]
    )
    lagged = sliced.with_previous("log_offset", "logged_at").to_frame()
    previous_offset = F.col("previous_log_offset")
    offset = F.col("log_offset")
    return lagged.filter(previous_offset + 1 < offset).select(
        "log_name",
        "partition_no",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("n_missing"),
        F.col("previous_logged_at").alias("logged_before"),
        F.col("logged_at").alias("logged_after"),
    )


def lateness_by_day(events: DataFrame) -> DataFrame:
    """Aggregate the delay between event time and log time of message events, per day and timestamp unit."""
    event_timestamp = F.col("event_timestamp")
    lateness = F.col("lateness_ms")
    delays = events.select(
        day_of("logged_at").alias("log_day"),
        infer_time_unit(event_timestamp).alias("time_unit"),
        millis_between(parse_event_time(event_timestamp), F.col("logged_at")).alias(
            "lateness_ms"
        ),
    )
    return delays.groupBy("log_day", "time_unit").agg(
        F.count("*").alias("n_events"),
        F.sum((lateness > _MINUTE_MS).cast("int")).alias("n_late_minute"),
        F.sum((lateness > _HOUR_MS).cast("int")).alias("n_late_hour"),
        F.max(lateness).alias("max_lateness_ms"),
    )
