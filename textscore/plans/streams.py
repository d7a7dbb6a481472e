"""Queries that run a streaming job over all available input and return its output."""

import logging
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import Folder, resolve_output_folder, materialize
from textscore.functions.labels import get_label_mapping
from textscore.functions.times import is_within
from textscore.jobs.messages import bulk_load
from textscore.operators.corpus import index_labels, prepare_posts
from textscore.operators.events import parse_published_messages, valid_scores
from textscore.operators.frames import run_concurrently, create_small_df
from textscore.operators.messages import flatten_messages
from textscore.operators.metrics import quality_per_model
from textscore.operators.model import Model
from textscore.operators.training import fit_model
from textscore.plans.messages import get_or_create_message_table
from textscore.sources.dataset import Dataset
from textscore.sources.logs import FileLog, FilteredSource
from textscore.sources.message_table import RECEIPT_SCHEMA, MessageTable
from textscore.sources.model_store import (
    list_generations,
    load_model,
    load_notes,
    save_model,
)
from textscore.streaming import ingest, monitors
from textscore.streaming.label_totals import LabelTotals
from textscore.streaming.learning import train_stream
from textscore.streaming.runner import AVAILABLE_NOW_TRIGGER, catch_up
from textscore.streaming.scoring import DistinctScores, parse_score_log, score_stream
from textscore.streaming.service import Service
from textscore.streaming.unanswered import UnansweredEvents
from textscore.streaming.write_back import write_back_stream

logger = logging.getLogger(__name__)

# Polling of the live message table uses exponential backoff so that it cannot starve the streaming queries.
_INITIAL_DELAY_SECONDS = 1.0

LOOKUP_PERIOD = (datetime(2026, 3, 9, 19), datetime(2026, 3, 9, 23))


def _score_whole_log(data: Dataset, model: Model, out: Folder) -> DataFrame:
    save_model(model, out / "model")
    log = FileLog(out / "score_log")
    source = data.source("message_events")
    score_stream(
        source, log, out / "model", out / "progress", "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return parse_score_log(log)


def score_message_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the entire message log with the current model and return the published score events."""
    data = Dataset(spark, data_dir)
    scores = _score_whole_log(data, data.model, resolve_output_folder(spark, out_dir))
    return scores.select("tweet_id", "sentiment", "score", "payload")


def train_then_score_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then score the message log with a job that loads it from the saved folder."""
    data = Dataset(spark, data_dir)
    model = fit_model(prepare_posts(data.spread("training_posts")), data.analyzer)
    scores = _score_whole_log(data, model, resolve_output_folder(spark, out_dir))
    return scores.select("partition_no", "log_offset", "tweet_id", "sentiment", "score")


def ingest_submission_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest submissions and return the stored row and published event for each accepted one."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = get_or_create_message_table(data, out / "table")
    log = FileLog(out / "message_log")
    ingest.ingest_stream(
        data.source("submissions"), table, log, out / "progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    stored = table.scan_messages(RECEIPT_SCHEMA).filter(F.col("request_id").isNotNull())
    events = parse_published_messages(log.read()).select(
        F.col("tweet_id").cast("bigint").alias("id"),
        F.col("message_key").alias("event_key"),
        F.col("text").alias("event_text"),
        "event_timestamp",
    )
    return stored.join(events, "id", "left").select(
        "request_id",
        "id",
        "raw_data.*",
        "ingested_at",
        "event_key",
        "event_text",
        "event_timestamp",
    )


def ingest_with_several_writers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the message table after two streams and a bulk load concurrently ingest a third of the input each."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = get_or_create_message_table(data, out / "table")
    writer_no = F.pmod("request_id", F.lit(3)).cast("int")

    def run_stream(writer_index: int) -> None:
        source = FilteredSource(data.source("submissions"), writer_no == writer_index)
        ingest_args = (
            source,
            MessageTable(out / "table"),
            FileLog(out / "message_log"),
            out / f"progress-{writer_index}",
        )
        ingest.ingest_stream(*ingest_args, AVAILABLE_NOW_TRIGGER).awaitTermination()

    def run_bulk_load() -> None:
        submissions = data.spread("submissions").filter(writer_no == 2)
        bulk_load(
            submissions, MessageTable(out / "table"), out / "rejected", run="backlog"
        )

    run_concurrently(
        spark, [partial(run_stream, 0), partial(run_stream, 1), run_bulk_load]
    )
    return table.scan_messages(RECEIPT_SCHEMA).select(
        "id", "request_id", writer_no.alias("writer_no"), "raw_data.*", "ingested_at"
    )


def write_back_score_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write streamed scores back to their messages and return the updated message table."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = get_or_create_message_table(data, out / "table")
    write_back_stream(
        data.source("score_events"), table, out / "progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return flatten_messages(table.scan_messages())


def compact_message_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the message table during and after score write-back, and join the two snapshots on id."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = get_or_create_message_table(data, out / "table")

    def write_back(is_early: bool) -> None:
        scores = FilteredSource(
            data.source("score_events"), (F.col("partition_no") < 2) == is_early
        )
        write_back_stream(
            scores,
            table,
            out / ("early" if is_early else "late"),
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    write_back(is_early=True)
    first_snapshot, _ = run_concurrently(
        spark,
        [partial(table.compact, table.extent()), partial(write_back, is_early=False)],
    )
    earlier_messages = flatten_messages(table.snapshot(first_snapshot)).select(
        "id", "sentiment", "score"
    )
    latest_messages = flatten_messages(table.snapshot(table.compact()))
    return earlier_messages.toDF("id", "snapshot_sentiment", "snapshot_score").join(
        latest_messages, "id"
    )


def lookup_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: tuple[datetime, datetime] = LOOKUP_PERIOD,
) -> DataFrame:
    """Return messages ingested in ``period`` (time range lookup) and messages scored in it (id lookup)."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = get_or_create_message_table(data, out / "table")
    write_back_stream(
        data.source("score_events"), table, out / "progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    table.compact()
    scores = valid_scores(
        data.table("score_events").filter(is_within("logged_at", *period))
    )
    ids = materialize(scores.select("id").distinct())

    def format_result(lookup_kind: str, df: DataFrame) -> DataFrame:
        found = F.col("ingested_at").isNotNull().alias("found")
        return df.select(
            F.lit(lookup_kind).alias("lookup_kind"), "id", found, *df.columns[1:]
        )

    by_time = flatten_messages(table.ingested_between(*period))
    by_id = ids.join(flatten_messages(table.lookup(ids)), "id", "left")
    return format_result("time", by_time).union(format_result("id", by_id))


def archive_raw_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every raw payload in the message log to a flat table and return its rows."""
    out = resolve_output_folder(spark, out_dir)
    source = Dataset(spark, data_dir).source("message_events")
    archive = ingest.archive_table(out / "archive")
    ingest.archive_raw_stream(
        source, archive, out / "progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return archive.read()


def _create_service(data: Dataset, table: MessageTable, out: Folder) -> Service:
    save_model(data.model, out / "model")
    return Service.in_folder(out, data.source("submissions"), table, out / "model")


def _served_messages(service: Service) -> DataFrame:
    return flatten_messages(service.table.scan_messages(RECEIPT_SCHEMA), "request_id")


def submit_score_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the service end to end from an empty table: store, publish, score and write back accepted submissions."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    service = _create_service(data, MessageTable(out / "table"), out)
    service.drain()
    return _served_messages(service)


def live_concurrent_services(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the three stages concurrently while polling the table, then return all existing and new messages."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    service = _create_service(
        data, get_or_create_message_table(data, out / "table"), out
    )
    with ThreadPoolExecutor(1) as pool, service.running(
        {"processingTime": "100 milliseconds"}
    ) as stages:
        futures = [pool.submit(catch_up, stage) for stage in stages]
        delay_seconds = _INITIAL_DELAY_SECONDS
        while wait(futures, delay_seconds).not_done:
            submitted = _served_messages(service).filter(
                F.col("request_id").isNotNull()
            )
            counts = submitted.agg(F.count("*"), F.count("sentiment")).first()
            logger.info("The table lists %d new messages, %d of them scored", *counts)
            delay_seconds *= 2
        for stage in futures:
            stage.result()
    return _served_messages(service)


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the event count and mean confidence per predicted label and event-time hour."""
    data = Dataset(spark, data_dir)
    monitor = monitors.HourlySentiment(resolve_output_folder(spark, out_dir))
    monitor.start(
        data.source("message_events"), data.model, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return monitor.read()


def stream_negative_spikes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the message log over one-hour sliding windows and flag spikes in negative sentiment."""
    data = Dataset(spark, data_dir)
    monitor = monitors.NegativeSpikes(resolve_output_folder(spark, out_dir))
    monitor.start(
        data.source("message_events"), data.model, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return monitor.read()


def stream_score_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered message events and return one score per distinct event."""
    data = Dataset(spark, data_dir)
    job = DistinctScores(resolve_output_folder(spark, out_dir))
    job.start(
        data.source("message_events"), data.model, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return job.read()


def stream_unanswered_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return message events with no matching score event within ten minutes."""
    data = Dataset(spark, data_dir)
    monitor = UnansweredEvents(resolve_output_folder(spark, out_dir))
    monitor.start(
        data.source("message_events"),
        data.source("score_events"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return monitor.read()


def stream_current_label_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages per source and current label, retracting a message's previous score when a new one arrives."""
    data = Dataset(spark, data_dir)
    monitor = LabelTotals(resolve_output_folder(spark, out_dir))
    monitor.start(
        data.source("score_events"),
        data.source("stored_messages"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return monitor.read()


def stream_trending_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each day's top ten terms in the message log by day-over-day increase in event count."""
    data = Dataset(spark, data_dir)
    monitor = monitors.TrendingTerms(resolve_output_folder(spark, out_dir))
    monitor.start(
        data.source("message_events"), data.analyzer, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return monitor.risers()


def stream_reject_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly counts and rates per validation status for submissions, message events and score events."""
    data = Dataset(spark, data_dir)
    monitor = monitors.RejectRates(resolve_output_folder(spark, out_dir))
    sources = map(data.source, ("submissions", "message_events", "score_events"))
    monitor.start(*sources, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return monitor.read()


def stream_approx_distinct_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily distinct id and text counts in the message log to help detect replays and flooding."""
    data = Dataset(spark, data_dir)
    monitor = monitors.DistinctMessages(resolve_output_folder(spark, out_dir))
    monitor.start(
        data.source("message_events"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return monitor.read()


def stream_incremental_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the current model from streamed training posts and evaluate each generation on the validation posts.

    Generation 1 is the model before any update.
    """
    return _run_incremental_training(
        Dataset(spark, data_dir),
        "training_posts",
        "validation_posts",
        resolve_output_folder(spark, out_dir),
    )


def learn_drifting_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally train and evaluate on posts labelled since the model was saved, which show vocabulary drift."""
    return _run_incremental_training(
        Dataset(spark, data_dir),
        "labelled_feed",
        "feed_validation_posts",
        resolve_output_folder(spark, out_dir),
    )


def _run_incremental_training(
    data: Dataset, training: str, validation: str, out: Folder
) -> DataFrame:
    model_folder = out / "model"
    if not list_generations(model_folder):
        save_model(data.model, model_folder)
    train_stream(
        data.source(training), model_folder, out / "progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    generations = list_generations(model_folder)
    labels = data.model.labels
    posts = index_labels(
        prepare_posts(data.spread(validation), folds=get_label_mapping(labels)), labels
    )
    model_metrics = quality_per_model(
        posts, [load_model(model_folder, generation) for generation in generations]
    )
    rows = [
        (
            generation,
            load_notes(model_folder, generation).get("n_new_posts", 0),
            *metrics,
        )
        for generation, metrics in zip(generations, model_metrics)
    ]
    return create_small_df(
        out.spark,
        rows,
        "generation int, n_new_posts bigint, n_rows bigint, accuracy double, weighted_f1 double",
    )
