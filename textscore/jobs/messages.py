"""Batch jobs on the message table and the message log.

Jobs that append take a ``run`` name and are idempotent per run. Jobs that update existing rows write the full
result to a new table and leave the old one intact, so that readers can switch over when it is complete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.folders import Folder, materialize
from textscore.operators import events
from textscore.operators.frames import cached, run_concurrently
from textscore.operators.messages import (
    to_json_lines,
    label_transitions,
    score_messages,
    with_stored_score,
)
from textscore.operators.model import Model
from textscore.operators.ordering import assign_ids
from textscore.operators.recovery import recover_messages
from textscore.operators.salting import HotKeys, sample_for_salting
from textscore.operators.scores import (
    apply_newer_scores,
    apply_scores,
    flag_unknown_ids,
    with_no_score_position,
)
from textscore.operators.submissions import (
    build_message_rows,
    is_accepted,
    rejected_submissions,
    validate_submissions,
    without_accepted_bodies,
)
from textscore.sources.logs import Log
from textscore.sources.message_table import MessageTable
from textscore.sources.parts import record_quarantine, submission_quarantine

# Audit columns that the jobs below write in addition to the table's own columns.
MERGE_AUDIT_SCHEMA = "updated boolean"
SCORING_AUDIT_SCHEMA = "was_scored_now boolean, previous_sentiment string"
RECOVERY_AUDIT_SCHEMA = "n_texts bigint"


def bulk_load(
    submissions: DataFrame, table: MessageTable, quarantine: Folder, run: str
) -> None:
    """Append all valid submissions, unscored, with consecutive new ids in order of receipt; quarantine the rest."""
    validated = materialize(without_accepted_bodies(validate_submissions(submissions)))

    def write_accepted() -> None:
        if not table.messages.has(run):
            accepted = validated.filter(is_accepted())
            with_ids = assign_ids(
                accepted,
                ["received_at", "request_id"],
                above=table.claim_ids(accepted.count()),
            )
            table.append_messages(run, build_message_rows(with_ids, "request_id"))

    rejected = rejected_submissions(validated)
    run_concurrently(
        quarantine.spark,
        [
            write_accepted,
            lambda: submission_quarantine(quarantine).append(run, rejected),
        ],
    )


def merge_score_log(
    messages: DataFrame,
    score_records: DataFrame,
    target: MessageTable,
    quarantine: Folder,
    run: str,
) -> None:
    """Merge a full score log into the messages and write them to ``target``; quarantine rejected records."""
    with cached(events.decode_scores(score_records)) as decoded:
        merged = apply_scores(messages, decoded.filter(events.is_ok()))
        rejected = events.rejected_records(_validate_score_ids(decoded, messages))
        writes = [
            lambda: target.fill(merged),
            lambda: record_quarantine(quarantine).append(run, rejected),
        ]
        run_concurrently(quarantine.spark, writes)


def rebuild(
    message_records: DataFrame,
    score_records: DataFrame,
    target: MessageTable,
    quarantine: Folder,
) -> None:
    """Rebuild a lost table in ``target`` from the message and score logs, so ingestion and write-back can resume.

    Rejected records are written to ``messages`` and ``scores`` under ``quarantine``.
    """
    message_events = materialize(
        events.with_message_ids(events.decode_messages(message_records))
    )
    messages = with_no_score_position(
        recover_messages(message_events.filter(events.is_ok()))
    )
    with cached(events.decode_scores(score_records)) as score_events:
        target.fill(apply_newer_scores(messages, score_events.filter(events.is_ok())))
        for name, validated in {
            "messages": message_events,
            "scores": _validate_score_ids(score_events, target.scan_messages()),
        }.items():
            record_quarantine(quarantine / name).append(
                "rebuild", events.rejected_records(validated)
            )


def _validate_score_ids(scores: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply ``flag_unknown_ids`` to cached score records. The count also populates the cache for subsequent jobs."""
    return flag_unknown_ids(
        scores,
        messages,
        HotKeys.among(sample_for_salting(scores, scores.count()), "id"),
    )


def backfill(messages: DataFrame, model: Model, target: MessageTable) -> None:
    """Write the messages to ``target``, scoring those that have text but no label yet."""
    target.fill(score_messages(messages, model, only_unscored=True))


def rescore(messages: DataFrame, model: Model, target: MessageTable) -> DataFrame:
    """Rescore all messages, write them to ``target`` and return the label transitions."""
    target.fill(score_messages(messages, model, only_unscored=False))
    return label_transitions(target.scan_messages(SCORING_AUDIT_SCHEMA))


def export_messages(messages: DataFrame, folder: Folder) -> None:
    """Export all messages to a new folder as JSON Lines."""
    to_json_lines(messages).write.text(folder.path)


def publish_messages(messages: DataFrame, log: Log, run: str) -> None:
    """Publish stored messages to the message log, keyed by id."""
    log.publish(run, events.encode_messages(events.to_message_events(messages)))


def republish_unscored(messages: DataFrame, log: Log, run: str) -> None:
    """Republish every stored message that has no label, so that the scoring stream picks it up."""
    publish_messages(
        with_stored_score(messages).filter(F.col("sentiment").isNull()), log, run
    )


def publish_direct(requests: DataFrame, log: Log, quarantine: Folder, run: str) -> None:
    """Publish prebuilt events from ``payload`` without validating or storing them. Only non-objects are rejected."""
    is_malformed = F.col("status") == events.MALFORMED
    payload_if_malformed = F.when(is_malformed, F.col("payload"))
    with cached(
        events.decode_messages(requests).withColumn("payload", payload_if_malformed)
    ) as decoded:
        record_quarantine(quarantine).append(
            run, events.rejected_records(decoded.filter(is_malformed))
        )
        log.publish(run, events.encode_messages(decoded.filter(~is_malformed)))
