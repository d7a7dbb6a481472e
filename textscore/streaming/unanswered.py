"""Detection of message events that were not scored within a timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.functions.times import epoch_seconds
from textscore.operators.events import messages_with_valid_ids, valid_scores
from textscore.operators.frames import cached
from textscore.operators.key_ranges import BatchKeys
from textscore.operators.salting import SALT_COL, HotKeys, sample_for_salting
from textscore.sources.logs import Source
from textscore.sources.parts import PartTable
from textscore.sources.result_table import ResultTable
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    Batch,
    Trigger,
    start_or_resume_stream,
)

_EVENT_COLUMNS = ("partition_no", "log_offset", "id", "logged_at")
_EVENT_SCHEMA = "partition_no int, log_offset bigint, id bigint, logged_at timestamp_ntz, period bigint, is_waiting boolean"
_SPAN_SCHEMA = "id bigint, period bigint, since timestamp_ntz, until timestamp_ntz"


class UnansweredEvents:
    """Tracks message events with no score logged for their id within the timeout (ten minutes by default).

    A stream-stream join would need a watermark, which drops late records, and would pair every event with every
    score of a hot id. Instead, time is bucketed into periods of ``timeout_seconds``. The scores for one id and period
    match exactly the events from ``timeout_seconds`` before the first score up to the last, so they are stored as a
    single span. An event is compared only with the few spans that overlap its period, regardless of arrival order.
    """

    def __init__(self, folder: Folder, timeout_seconds: int = 600):
        self._patience = timeout_seconds
        self._progress = folder / "progress"
        self._spans = PartTable(
            folder / "spans", _SPAN_SCHEMA, spans={"period": F.col("period")}
        )
        self._events = ResultTable(
            folder / "waiting",
            _EVENT_SCHEMA,
            [*_EVENT_COLUMNS, "period"],
            is_live="is_waiting",
        )

    def start(
        self, messages: Source, scores: Source, trigger: Trigger = ONE_SECOND_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job."""
        messages_df = messages_with_valid_ids(messages.stream()).select(
            *_EVENT_COLUMNS, F.lit(False).alias("is_score")
        )
        scores_df = valid_scores(scores.stream()).select(
            *_EVENT_COLUMNS, F.lit(True).alias("is_score")
        )
        period = F.floor(epoch_seconds(F.col("logged_at")) / self._patience)
        records = messages_df.unionByName(scores_df).withColumn("period", period)
        return start_or_resume_stream(records, self._progress, self._update, trigger)

    def read(self) -> DataFrame:
        """Return the events with no matching score so far, including those that have not timed out yet."""
        return self._events.read().select(*_EVENT_COLUMNS)

    def _update(self, batch: Batch) -> None:
        with cached(batch.rows) as records:
            self._spans.append(
                batch.name, self._answered_spans(records.filter("is_score"))
            )
            period_keys = BatchKeys.of(
                records.select(_explode_current_and_previous_period()), "period"
            )
            new_events = records.filter(~F.col("is_score")).drop("is_score")
            pending_events = (
                self._events.read().filter(period_keys.in_ranges()).drop("is_waiting")
            )
            spans = self._spans.read_within("period", period_keys.ranges).filter(
                period_keys.in_ranges()
            )
            hot_keys = HotKeys.among(
                _with_join_key(
                    sample_for_salting(new_events.unionByName(pending_events))
                ),
                "cell",
            )
            unmatched_events = _join_with_spans(
                new_events, spans, hot_keys, "left_anti"
            )
            resolved_events = _join_with_spans(
                pending_events, self._spans.read_part(batch.name), hot_keys, "left_semi"
            )
            changes = unmatched_events.withColumn(
                "is_waiting", F.lit(True)
            ).unionByName(resolved_events.withColumn("is_waiting", F.lit(False)))
            self._events.upsert(batch.number, changes)

    def _answered_spans(self, scores: DataFrame) -> DataFrame:
        spans = scores.groupBy("id", "period").agg(
            F.timestamp_add("SECOND", F.lit(-self._patience), F.min("logged_at")).alias(
                "since"
            ),
            F.max("logged_at").alias("until"),
        )
        return spans.select(
            "id", _explode_current_and_previous_period(), "since", "until"
        ).sortWithinPartitions("period")


def _explode_current_and_previous_period() -> Column:
    return F.explode(F.array(F.col("period") - 1, F.col("period"))).alias("period")


def _with_join_key(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.xxhash64("id", "period"))


def _join_with_spans(
    events: DataFrame, spans: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    """Semi- or anti-join events with the spans that cover them, salting hot (id, period) keys to reduce skew."""
    left = hot_keys.split(_with_join_key(events), "partition_no", "log_offset")
    right = hot_keys.copied(_with_join_key(spans))
    key_conditions = [
        left[column] == right[column] for column in ("id", "period", SALT_COL)
    ]
    in_span = left["logged_at"].between(right["since"], right["until"])
    return left.join(right, [*key_conditions, in_span], how).select(*events.columns)
