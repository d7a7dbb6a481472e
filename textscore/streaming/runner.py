"""Helpers for starting and resuming streaming jobs.

Spark replays a batch if a job failed before committing it. Every batch therefore has a name that is stable across
replays, which all outputs use as an idempotency key.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.sources.logs import Source, StartPosition

Trigger = Mapping[str, bool | str]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
ONE_SECOND_TRIGGER: Trigger = {"processingTime": "1 second"}

_JOB_ID_FILE = "job-id"
_CHECKPOINT_DIR = "checkpoint"
_QUARANTINE_DIR = "rejected"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch: its rows, its batch id within the job, and a name that is unique across jobs."""

    rows: DataFrame
    number: int
    name: str

    def discard(self) -> None:
        """Write the rows to the noop sink. Stateful jobs must evaluate even replayed batches, or no state is saved."""
        self.rows.write.format("noop").mode("append").save()


def start_or_resume_stream(
    stream: DataFrame,
    progress_folder: Folder,
    handler: Callable[[Batch], None],
    trigger: Trigger,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a job, calling ``handler`` for each batch. ``settings`` apply to this job only."""
    job_id = _get_or_create_job_id(progress_folder)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: handler(
                Batch(df, batch_id, f"{job_id}-{batch_id:012d}")
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", (progress_folder / _CHECKPOINT_DIR).path)
        .trigger(**trigger)
    )
    with _override_session_settings(progress_folder.spark, settings or {}):
        return writer.start()


def subscribe(
    source: Source, progress_folder: Folder, start_position: StartPosition
) -> DataFrame:
    """Return the source as a stream. ``start_position`` applies only if the job has no saved progress."""
    stream = source.stream(start_position)
    if (
        start_position == "latest"
        and not source.can_seek
        and not (progress_folder / _JOB_ID_FILE).exists()
    ):
        # No-op batches checkpoint the existing files as processed without reading them.
        noop_writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: None
        ).trigger(**AVAILABLE_NOW_TRIGGER)
        noop_writer.option(
            "checkpointLocation", (progress_folder / _CHECKPOINT_DIR).path
        ).start().awaitTermination()
    return stream


def catch_up(job: StreamingQuery) -> None:
    """Wait until a running job has processed everything that arrived before this call."""
    job.processAllAvailable()
    # The first wait can return early if an in-flight poll listed the source just before this call.
    job.processAllAvailable()


def quarantine_folder(progress_folder: Folder) -> Folder:
    """Return the folder where a job stores its rejected records."""
    return progress_folder / _QUARANTINE_DIR


def _get_or_create_job_id(progress_folder: Folder) -> str:
    if not (progress_folder / _JOB_ID_FILE).exists():
        progress_folder.publish_text(_JOB_ID_FILE, uuid.uuid4().hex)
    return progress_folder.read_text(_JOB_ID_FILE)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    with _query_start_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
