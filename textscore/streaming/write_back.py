"""Streaming job that applies the score log to the message table."""

from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.operators import events
from textscore.operators.frames import cached
from textscore.operators.key_ranges import BatchKeys
from textscore.operators.scores import flag_unknown_ids, latest_scores
from textscore.sources.logs import Source
from textscore.sources.message_table import MessageTable
from textscore.sources.parts import record_quarantine
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    Batch,
    Trigger,
    quarantine_folder,
    start_or_resume_stream,
)


def write_back_stream(
    source: Source,
    table: MessageTable,
    progress_folder: Folder,
    trigger: Trigger = ONE_SECOND_TRIGGER,
) -> StreamingQuery:
    """Update each stored message with its latest score in log order. No rows are inserted.

    Malformed records and those with invalid or unknown ids are quarantined, so a score is never applied to a
    message that is assigned the same id later. Each batch reads only the table's id column, and only for the id
    ranges in that batch.
    """
    quarantine = record_quarantine(quarantine_folder(progress_folder))

    def write_back(batch: Batch) -> None:
        with cached(events.decode_scores(batch.rows)) as decoded:
            batch_keys = BatchKeys.of(decoded, "id")
            with cached(table.stored_ids(batch_keys)) as stored_ids:
                validated = flag_unknown_ids(
                    decoded, batch_keys.per_key(stored_ids), batch_keys.hot()
                )
                # Quarantine first, so an event is not lost if its message is stored between a crash and the replay.
                quarantine.append(batch.name, events.rejected_records(validated))
                latest = latest_scores(decoded.filter(events.is_ok()))
                table.record_scores(
                    batch.name,
                    latest.join(batch_keys.per_key(stored_ids), "id", "left_semi"),
                )

    return start_or_resume_stream(source.stream(), progress_folder, write_back, trigger)
