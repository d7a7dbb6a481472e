"""Batch queries and jobs for the message table. Jobs that modify the table operate on a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import Folder, resolve_output_folder
from textscore.jobs import messages as jobs
from textscore.operators import submissions
from textscore.operators.events import parse_published_messages
from textscore.operators.messages import flatten_messages, with_stored_score
from textscore.sources.dataset import Dataset
from textscore.sources.logs import FileLog
from textscore.sources.message_table import MessageTable


def get_or_create_message_table(data: Dataset, folder: Folder) -> MessageTable:
    """Return a message table seeded with the stored messages, reusing an existing copy unchanged."""
    table = MessageTable(folder)
    table.append_messages("stored_messages", data.spread("stored_messages"))
    return table


def list_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all stored messages as JSON Lines and return them with their label and confidence, if scored."""
    messages = Dataset(spark, data_dir).spread("stored_messages")
    jobs.export_messages(messages, resolve_output_folder(spark, out_dir) / "export")
    return flatten_messages(messages)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify submissions as accepted, blank or malformed, and extract the text and source of accepted ones."""
    validated = submissions.validate_submissions(
        Dataset(spark, data_dir).spread("submissions")
    )
    return validated.select("request_id", "status", "text", "source")


def bulk_load_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk load submissions, assigning consecutive ids in arrival order, and return the message table."""
    data = Dataset(spark, data_dir)
    out_folder = resolve_output_folder(spark, out_dir)
    table = get_or_create_message_table(data, out_folder / "table")
    jobs.bulk_load(
        data.spread("submissions"), table, out_folder / "rejected", run="submissions"
    )
    existing = table.messages.read_part("stored_messages").withColumn(
        "is_new", F.lit(False)
    )
    inserted = table.messages.read_part("submissions").withColumn("is_new", F.lit(True))
    return flatten_messages(existing.unionByName(inserted), "is_new").select(
        "id", "is_new", "text", "source", "sentiment", "ingested_at"
    )


def merge_score_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the full score log into the messages' JSON documents and return the message table."""
    data = Dataset(spark, data_dir)
    out_folder = resolve_output_folder(spark, out_dir)
    table = MessageTable(out_folder / "table")
    jobs.merge_score_log(
        data.spread("stored_messages"),
        data.spread("score_events"),
        table,
        out_folder / "rejected",
        "merge",
    )
    n_members = F.when(
        F.col("has_document"),
        F.size(F.array_distinct(F.json_object_keys("processed_data"))),
    )
    merged = with_stored_score(table.scan_messages(jobs.MERGE_AUDIT_SCHEMA))
    return merged.select(
        "id",
        "updated",
        "sentiment",
        "score",
        n_members.alias("n_members"),
        "processed_data",
    )


def rebuild_message_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the message table from the message and score logs alone, with a distinct text count per id."""
    data = Dataset(spark, data_dir)
    out_folder = resolve_output_folder(spark, out_dir)
    table = MessageTable(out_folder / "table")
    jobs.rebuild(
        data.spread("message_events"),
        data.spread("score_events"),
        table,
        out_folder / "rejected",
    )
    recovered = flatten_messages(
        table.scan_messages(jobs.RECOVERY_AUDIT_SCHEMA), "n_texts"
    )
    return recovered.select(
        "id", "text", "sentiment", "score", "ingested_at", "n_texts"
    )


def backfill_unscored_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill scores for messages without a label and return the message table."""
    data = Dataset(spark, data_dir)
    table = MessageTable(resolve_output_folder(spark, out_dir) / "table")
    jobs.backfill(data.spread("stored_messages"), data.model, table)
    backfilled = with_stored_score(table.scan_messages(jobs.SCORING_AUDIT_SCHEMA))
    return backfilled.select(
        "id", F.col("was_scored_now").alias("backfilled"), "sentiment", "score"
    )


def rescore_all_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the whole message table with the current model and report label transitions."""
    data = Dataset(spark, data_dir)
    table = MessageTable(resolve_output_folder(spark, out_dir) / "table")
    return jobs.rescore(data.spread("stored_messages"), data.model, table)


def republish_unscored_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish all unscored messages and return the resulting message log."""
    log = FileLog(resolve_output_folder(spark, out_dir) / "message_log")
    jobs.republish_unscored(
        Dataset(spark, data_dir).spread("stored_messages"), log, run="republished"
    )
    return parse_published_messages(log.read()).select(
        "message_key", "text", "event_timestamp", "payload"
    )


def publish_direct_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish payloads directly as events, bypassing submission validation and storage, and return the message log."""
    out_folder = resolve_output_folder(spark, out_dir)
    log = FileLog(out_folder / "message_log")
    jobs.publish_direct(
        Dataset(spark, data_dir).spread("message_events"),
        log,
        out_folder / "rejected",
        run="direct",
    )
    return parse_published_messages(log.read()).select(
        "message_key", "text", "event_timestamp", "payload", "partition_no"
    )
