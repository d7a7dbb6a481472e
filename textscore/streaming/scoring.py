"""Streaming jobs that score the message log."""

from collections.abc import Iterable, Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.functions.json_values import to_json_object
from textscore.operators import events
from textscore.operators.frames import cached, shared
from textscore.operators.model import Model, predict
from textscore.sources.logs import FileLog, Log, Source, StartPosition
from textscore.sources.model_store import load_model
from textscore.sources.parts import PartTable, record_quarantine
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    Batch,
    Trigger,
    quarantine_folder,
    start_or_resume_stream,
    subscribe,
)
from textscore.streaming.state import state_settings

# Headers of a published score: the partition and offset of the source message, and the model version.
SCORE_HEADERS_SCHEMA = (
    "message_partition_no int, message_log_offset bigint, model_version bigint"
)

_EVENT_COLUMNS = ("tweet_id", "text", "event_timestamp")


def score_stream(
    source: Source,
    sink: Log,
    model_folder: Folder,
    progress_folder: Folder,
    start_position: StartPosition = "latest",
    trigger: Trigger = ONE_SECOND_TRIGGER,
) -> StreamingQuery:
    """Publish one score event for every message event that has text, including late and duplicate events.

    The model is loaded once; restart the job to pick up a new one. Records that are malformed or have no text are
    quarantined. The job is stateless and needs no shuffle.
    """
    model = load_model(model_folder).preloaded()
    quarantine = record_quarantine(quarantine_folder(progress_folder))
    headers = [
        F.col("partition_no").alias("message_partition_no"),
        F.col("log_offset").alias("message_log_offset"),
        F.lit(model.version).cast("bigint").alias("model_version"),
    ]

    def score(batch: Batch) -> None:
        # Score before caching so that texts and the payloads of valid records stay out of the cache.
        payload_if_rejected = F.when(~events.is_ok(), F.col("payload")).alias("payload")
        predictions = predict(events.decode_messages(batch.rows), model).select(
            *events.LOG_ORDER,
            "status",
            payload_if_rejected,
            "tweet_id",
            "predicted",
            "score",
        )
        with cached(predictions) as records:
            quarantine.append(batch.name, events.rejected_records(records))
            scores = events.to_score_events(records.filter(events.is_ok()), *headers)
            sink.publish(batch.name, events.encode_scores(scores))

    return start_or_resume_stream(
        subscribe(source, progress_folder, start_position),
        progress_folder,
        score,
        trigger,
    )


def parse_score_log(score_log: FileLog) -> DataFrame:
    """Return the events in a score log, each with the ``partition_no`` and ``log_offset`` of its source message."""
    scores = events.parse_published_scores(score_log.read(SCORE_HEADERS_SCHEMA))
    return scores.withColumns(
        {name: F.col(f"message_{name}") for name in ("partition_no", "log_offset")}
    )


class DistinctScores:
    """Scores each distinct message event once, no matter how many duplicates arrive or how late."""

    def __init__(self, folder: Folder, state_partitions: int | None = None):
        self._settings = state_settings(
            folder.spark, is_large=True, n_partitions=state_partitions
        )
        self._progress = folder / "progress"
        self._scores = PartTable(
            folder / "scores",
            "tweet_id string, text string, event_timestamp bigint, sentiment string, score double",
        )

    def start(
        self, source: Source, model: Model, trigger: Trigger = ONE_SECOND_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job. Its state is a 32-byte digest per event, kept on disk."""
        digest = F.unhex(
            F.sha2(to_json_object(*map(F.col, _EVENT_COLUMNS), keep_nulls=True), 256)
        )
        keyed_events = events.valid_messages(source.stream()).select(
            *_EVENT_COLUMNS, digest.alias("digest")
        )
        deduplicated = _deduplicate_within_arrow_batches(keyed_events).dropDuplicates(
            ["digest"]
        )

        def score(batch: Batch) -> None:
            if self._scores.has(batch.name):
                batch.discard()
            else:
                # Join-based scoring reads its input several times, but a batch may update its state only once.
                with (
                    nullcontext(batch.rows)
                    if model.evidence.is_shipped
                    else shared(batch.rows)
                ) as batch_df:
                    scores = events.to_score_events(
                        predict(batch_df, model), "text", "event_timestamp"
                    )
                    self._scores.append(batch.name, scores)

        return start_or_resume_stream(
            deduplicated, self._progress, score, trigger, settings=self._settings
        )

    def read(self) -> DataFrame:
        """Return one row per distinct event scored so far."""
        return self._scores.read()


def _deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Keep one row per ``digest`` in each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated event would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["digest"].dictionary_encode().indices.to_numpy(),
                return_index=True,
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
