"""Streaming jobs that ingest submissions and archive raw log records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscore import schemas
from textscore.folders import Folder
from textscore.jobs.messages import publish_messages
from textscore.operators import events, submissions
from textscore.operators.frames import cached, run_concurrently
from textscore.operators.ordering import max_id_stride, with_unique_ids
from textscore.sources.logs import Log, Source
from textscore.sources.message_table import MessageTable
from textscore.sources.parts import PartTable, record_quarantine, submission_quarantine
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    Batch,
    Trigger,
    quarantine_folder,
    start_or_resume_stream,
)

ARCHIVE_SOURCE = "kafka"


def ingest_stream(
    source: Source,
    table: MessageTable,
    sink: Log,
    checkpoint: Folder,
    trigger: Trigger = ONE_SECOND_TRIGGER,
) -> StreamingQuery:
    """Validate submissions, store the accepted ones with new ids, and then publish their events.

    Events are built from the stored rows, so a score never arrives before its message and a replayed batch
    publishes its originally assigned ids. Rejected submissions are quarantined.
    Each batch reserves its ids up front, so other jobs can append to the table concurrently.
    """
    quarantine = submission_quarantine(quarantine_folder(checkpoint))

    def process_batch(batch: Batch) -> None:
        with cached(
            submissions.without_accepted_bodies(
                submissions.validate_submissions(batch.rows)
            )
        ) as validated:
            accepted = validated.filter(submissions.is_accepted())
            rejected = submissions.rejected_submissions(validated)
            id_offset = table.claim_ids(
                accepted.count() * max_id_stride(accepted.sparkSession)
            )
            messages = submissions.build_message_rows(
                with_unique_ids(accepted, "id", id_offset), "request_id"
            )
            write_messages = partial(table.append_messages, batch.name, messages)
            run_concurrently(
                checkpoint.spark,
                [write_messages, partial(quarantine.append, batch.name, rejected)],
            )
        publish_messages(table.messages.read_part(batch.name), sink, batch.name)

    return start_or_resume_stream(source.stream(), checkpoint, process_batch, trigger)


def archive_table(folder: Folder) -> PartTable:
    """Return the flat archive table of raw payloads stored in ``folder``."""
    return PartTable(folder, schemas.ARCHIVE, spans={"id": F.col("id")})


def archive_raw_stream(
    source: Source,
    archive: PartTable,
    checkpoint: Folder,
    trigger: Trigger = ONE_SECOND_TRIGGER,
) -> StreamingQuery:
    """Archive every payload as unparsed text. Records with a null payload are quarantined."""
    quarantine = record_quarantine(quarantine_folder(checkpoint))
    payload = F.col("payload")

    def build_archive_rows(records: DataFrame, max_id: int | None) -> DataFrame:
        return with_unique_ids(
            records.filter(payload.isNotNull()), "id", above=max_id or 0
        ).select(
            "partition_no",
            "log_offset",
            "id",
            F.make_valid_utf8(payload.cast("string")).alias("tweet_text"),
            F.lit(ARCHIVE_SOURCE).alias("source"),
            F.col("logged_at").alias("ingested_at"),
        )

    def process_batch(batch: Batch) -> None:
        rejected = events.rejected_records(
            batch.rows.filter(payload.isNull()).withColumn(
                "status", F.lit("no_payload")
            )
        )
        write_archive = partial(
            archive.append_above,
            batch.name,
            "id",
            partial(build_archive_rows, batch.rows),
        )
        run_concurrently(
            checkpoint.spark,
            [write_archive, partial(quarantine.append, batch.name, rejected)],
        )

    return start_or_resume_stream(source.stream(), checkpoint, process_batch, trigger)
