"""Running aggregates over the logs. ``start`` starts or resumes a monitor, and ``read`` returns its current result."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscore.functions.labels import NEGATIVE
from textscore.functions.times import day_of, hour_start
from textscore.operators.events import (
    decode_messages,
    decode_scores,
    valid_messages,
    written_at,
)
from textscore.operators.frames import share_of_group, top_k_per_group
from textscore.operators.model import Model, predict
from textscore.operators.sketches import distinct_sketch
from textscore.operators.submissions import validate_submissions
from textscore.operators.terms import Analyzer
from textscore.sources.logs import Source
from textscore.streaming.runner import ONE_SECOND_TRIGGER, Trigger
from textscore.streaming.state import RunningAggregate


class HourlySentiment(RunningAggregate):
    """Event count and mean confidence per predicted label and event-time hour."""

    schema = (
        "hour_start timestamp_ntz, sentiment string, n_events bigint, score_sum double"
    )
    keys = ("hour_start", "sentiment")

    def start(
        self, messages: Source, model: Model, trigger: Trigger = ONE_SECOND_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the monitor. Events without a valid timestamp fall back to their log time."""

        def compute_increments(events: DataFrame) -> DataFrame:
            return predict(events, model).select(
                hour_start(written_at()).alias("hour_start"),
                F.col("predicted").alias("sentiment"),
                F.lit(1).alias("n_events"),
                F.col("score").alias("score_sum"),
            )

        return self._keep_adding(
            valid_messages(messages.stream()), compute_increments, trigger
        )

    def read(self) -> DataFrame:
        """Return the event count and ``mean_score`` per hour and sentiment."""
        return (
            super()
            .read()
            .withColumn("mean_score", F.col("score_sum") / F.col("n_events"))
            .drop("score_sum")
        )


class NegativeSpikes(RunningAggregate):
    """Share of negative messages per one-hour window sliding every 15 minutes, with an alert on a negative majority."""

    schema = "window_start timestamp_ntz, n_events bigint, n_negative bigint"
    keys = ("window_start",)

    def start(
        self, messages: Source, model: Model, trigger: Trigger = ONE_SECOND_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the monitor. Each event is counted in the four windows that contain its log time."""

        def compute_increments(events: DataFrame) -> DataFrame:
            windows = predict(events, model).select(
                F.window("logged_at", "60 minutes", "15 minutes"), "predicted"
            )
            return windows.select(
                F.col("window.start").alias("window_start"),
                F.lit(1).alias("n_events"),
                (F.col("predicted") == NEGATIVE).cast("int").alias("n_negative"),
            )

        return self._keep_adding(
            valid_messages(messages.stream()), compute_increments, trigger
        )

    def read(self, min_events: int = 20) -> DataFrame:
        """Return all windows, setting ``alert`` on those with at least ``min_events`` events and over half negative."""
        n_events = F.col("n_events")
        n_negative = F.col("n_negative")
        alert = (n_events >= min_events) & (2 * n_negative > n_events)
        return (
            super()
            .read()
            .withColumns({"negative_share": n_negative / n_events, "alert": alert})
        )


class RejectRates(RunningAggregate):
    """Record counts per input, hour and validation status (accepted, or the rejection reason)."""

    schema = (
        "input_name string, hour_start timestamp_ntz, status string, n_records bigint"
    )
    keys = ("input_name", "hour_start", "status")

    def start(
        self,
        submissions: Source,
        messages: Source,
        scores: Source,
        trigger: Trigger = ONE_SECOND_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume the monitor. Records are validated by the same operators that the service uses."""
        inputs = {
            "submissions": (validate_submissions(submissions.stream()), "received_at"),
            "message_events": (decode_messages(messages.stream()), "logged_at"),
            "score_events": (decode_scores(scores.stream()), "logged_at"),
        }
        statuses = [
            validated.select(
                F.lit(name).alias("input_name"),
                hour_start(time_col).alias("hour_start"),
                "status",
            )
            for name, (validated, time_col) in inputs.items()
        ]
        counts = (
            reduce(DataFrame.unionByName, statuses)
            .groupBy(*self.keys)
            .agg(F.count("*").alias("n_records"))
        )
        return self._keep_up_to_date(counts, trigger)

    def read(self) -> DataFrame:
        """Return the counts, each with its ``share`` of the total for that input and hour."""
        return (
            super()
            .read()
            .withColumn(
                "share", share_of_group("n_records", "input_name", "hour_start")
            )
        )


class DistinctMessages(RunningAggregate):
    """Daily event count and approximate distinct id and text counts. A large gap indicates a burst of duplicates."""

    schema = "log_day date, n_events bigint, distinct_ids bigint, distinct_texts bigint"
    keys = ("log_day",)

    def start(
        self, messages: Source, trigger: Trigger = ONE_SECOND_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the monitor. The state holds two HyperLogLog sketches per day."""
        daily_counts = (
            valid_messages(messages.stream())
            .groupBy(day_of("logged_at").alias("log_day"))
            .agg(
                F.count("*").alias("n_events"),
                F.hll_sketch_estimate(distinct_sketch(F.col("tweet_id"))).alias(
                    "distinct_ids"
                ),
                F.hll_sketch_estimate(distinct_sketch(F.col("text"))).alias(
                    "distinct_texts"
                ),
            )
        )
        return self._keep_up_to_date(daily_counts, trigger)


class TrendingTerms(RunningAggregate):
    """Daily count of the events that contain each term."""

    schema = "log_day date, term string, n_events bigint"
    keys = ("log_day", "term")
    has_large_state = True

    def start(
        self,
        messages: Source,
        analyzer: Analyzer,
        trigger: Trigger = ONE_SECOND_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume the monitor. Every term is counted, since a rare term may trend later."""
        distinct_terms = F.array_distinct(F.array_remove("terms", ""))
        counts = (
            analyzer.analyze(valid_messages(messages.stream()))
            .select(
                day_of("logged_at").alias("log_day"),
                F.explode(distinct_terms).alias("term"),
            )
            .groupBy(*self.keys)
            .agg(F.count("*").alias("n_events"))
        )
        return self._keep_up_to_date(counts, trigger)

    def risers(self, n_terms: int = 10, since: date | None = None) -> DataFrame:
        """Return each day's top ``n_terms`` terms by day-over-day count increase, skipping days before ``since``."""
        counts = (
            self.read().filter(F.col("log_day") >= since - timedelta(days=1))
            if since
            else self.read()
        )
        by_day = Window.partitionBy("term").orderBy("log_day")
        has_previous_day = F.lag("log_day").over(by_day) == F.date_sub("log_day", 1)
        deltas = (
            counts.withColumn(
                "n_previous",
                F.when(has_previous_day, F.lag("n_events").over(by_day)).otherwise(0),
            )
            .withColumn("rise", F.col("n_events") - F.col("n_previous"))
            .filter(F.col("log_day") >= since if since else F.lit(True))
        )
        top_terms = top_k_per_group(
            deltas.filter(F.col("rise") > 0),
            ["log_day"],
            [F.desc("rise"), "term"],
            n_terms,
        )
        return top_terms.select(
            "log_day", "rank_no", "term", "n_events", "n_previous", "rise"
        )
