"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_data import write_rows
from textscore.operators import bounded, key_ranges, term_lookup
from textscore.operators.events import valid_messages
from textscore.operators.messages import flatten_messages
from textscore.operators.model import predict
from textscore.plans import streams, streams_sql
from textscore.plans.messages import get_or_create_message_table
from textscore.plans.shared_sql import SHARED_CTES
from textscore.sources.dataset import TABLE_SCHEMAS, Dataset
from textscore.sources.logs import FileLog, FileSource, SubmissionLogSource
from textscore.sources.message_table import MessageTable
from textscore.sources.model_store import load_model, save_model
from textscore.streaming import monitors
from textscore.streaming.ingest import archive_raw_stream, archive_table, ingest_stream
from textscore.streaming.label_totals import LabelTotals
from textscore.streaming.runner import AVAILABLE_NOW_TRIGGER
from textscore.streaming.scoring import DistinctScores, parse_score_log, score_stream
from textscore.streaming.service import Service
from textscore.streaming.unanswered import UnansweredEvents
from textscore.streaming.write_back import write_back_stream

N_BATCHES = 3


class Feed:
    """Writes tables to streaming sources in batches that ignore event time, so most rows arrive late."""

    def __init__(self, folder, data_dir):
        self._folder = folder
        self._data_dir = data_dir
        self._names = []

    def source(self, name: str) -> FileSource:
        self._names.append(name)
        return FileSource((self._folder / name).create(), TABLE_SCHEMAS[name])

    def rows(self, name: str, batch_index: int) -> list[dict]:
        return brute_force.read_table(self._data_dir, name)[batch_index::N_BATCHES]

    def deliver(self, batch_index: int) -> None:
        for name in self._names:
            rows = [tuple(row.values()) for row in self.rows(name, batch_index)]
            write_rows(
                Path(self._folder.path) / name / f"wave-{batch_index}.parquet",
                TABLE_SCHEMAS[name],
                rows,
            )

    def forget_last_commit(self) -> None:
        """Delete each job's latest checkpoint commit to simulate a crash just after writing its last batch."""
        for commits_dir in Path(self._folder.path).glob("**/checkpoint/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )

    def run_with_restarts(self, run_job) -> None:
        """Run the job once per batch, replaying the second batch before the third."""
        for batch_index in range(N_BATCHES):
            self.deliver(batch_index)
            run_job()
            if batch_index == 1:
                self.forget_last_commit()


@pytest.fixture
def feed(folder, odd_dir) -> Feed:
    return Feed(folder, odd_dir)


@pytest.fixture
def service(odd, folder, feed) -> Service:
    save_model(odd.model, folder / "model")
    table = MessageTable(folder / "table")
    return Service.in_folder(
        folder / "home", feed.source("submissions"), table, folder / "model"
    )


def count_quarantine_reasons(quarantine) -> Counter:
    return Counter(row.reason for row in quarantine.read().collect())


MONITORS = {
    monitors.HourlySentiment: (
        ["message_events"],
        lambda dataset: [dataset.model],
        streams_sql.STREAM_HOURLY_SENTIMENT,
    ),
    monitors.NegativeSpikes: (
        ["message_events"],
        lambda dataset: [dataset.model],
        streams_sql.STREAM_NEGATIVE_SPIKES,
    ),
    monitors.TrendingTerms: (
        ["message_events"],
        lambda dataset: [dataset.analyzer],
        streams_sql.STREAM_TRENDING_TERMS,
    ),
    monitors.DistinctMessages: (
        ["message_events"],
        lambda dataset: [],
        streams_sql.EXACT_DISTINCT_MESSAGES,
    ),
    monitors.RejectRates: (
        ["submissions", "message_events", "score_events"],
        lambda dataset: [],
        streams_sql.STREAM_REJECT_RATES,
    ),
    DistinctScores: (
        ["message_events"],
        lambda dataset: [dataset.model],
        streams_sql.STREAM_SCORE_ONCE,
    ),
    UnansweredEvents: (
        ["message_events", "score_events"],
        lambda dataset: [],
        streams_sql.STREAM_UNANSWERED_EVENTS,
    ),
    LabelTotals: (
        ["score_events"],
        lambda dataset: [dataset.source("stored_messages")],
        streams_sql.STREAM_CURRENT_LABEL_TOTALS,
    ),
}


@pytest.mark.parametrize("monitor", MONITORS, ids=lambda monitor: monitor.__name__)
def test_monitors_match_batch_query_after_restarts(odd, odd_dir, folder, feed, monitor):
    table_names, get_extra_args, expected_sql = MONITORS[monitor]
    start_args = [
        *map(feed.source, table_names),
        *get_extra_args(odd),
        AVAILABLE_NOW_TRIGGER,
    ]
    feed.run_with_restarts(
        lambda: monitor(folder / "job").start(*start_args).awaitTermination()
    )
    reader = monitor(folder / "job")
    assert_matches_sql(
        reader.risers() if monitor is monitors.TrendingTerms else reader.read(),
        expected_sql,
        odd_dir,
    )


@pytest.mark.parametrize(
    "monitor", [monitors.HourlySentiment, monitors.NegativeSpikes, DistinctScores]
)
def test_monitors_support_model_too_large_to_broadcast(
    spark, odd_dir, folder, feed, monkeypatch, monitor
):
    monkeypatch.setattr(term_lookup, "MAX_SHIPPED_NUMBERS", 4)
    source = feed.source("message_events")
    model = Dataset(spark, odd_dir).model
    assert not model.evidence.is_shipped
    feed.run_with_restarts(
        lambda: monitor(folder / "job")
        .start(source, model, AVAILABLE_NOW_TRIGGER)
        .awaitTermination()
    )
    assert_matches_sql(monitor(folder / "job").read(), MONITORS[monitor][2], odd_dir)


def test_trending_terms_can_be_filtered_by_start_date(odd, folder):
    trends = monitors.TrendingTerms(folder)
    start_date = date(2026, 3, 8)
    trends.start(
        odd.source("message_events"), odd.analyzer, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    expected = [row for row in trends.risers().collect() if row.log_day >= start_date]
    assert_same_rows(trends.risers(since=start_date).collect(), expected)


def test_overwritten_outliers_do_not_affect_label_totals(folder, tmp_path):
    stored_rows = [
        (message_id, ("text", "web"), None, datetime(2026, 3, 1))
        for message_id in range(4)
    ]
    write_rows(
        tmp_path / "stored_messages" / "all.parquet",
        TABLE_SCHEMAS["stored_messages"],
        stored_rows,
    )
    totals = LabelTotals(folder / "job")
    mean_scores = []
    sources = [
        FileSource(folder / name, TABLE_SCHEMAS[name])
        for name in ("score_events", "stored_messages")
    ]
    for batch_index, scores in enumerate(
        [["1e17", "-1e300", "1e400", "0.7"], ["0.1", "0", "5e-324"]]
    ):
        payloads = [
            f'{{"tweetId":{n},"sentiment":"Positive","score":{score}}}'
            for n, score in enumerate(scores)
        ]
        records = [
            (None, n, 0, datetime(2026, 3, 2 + batch_index), payload.encode())
            for n, payload in enumerate(payloads)
        ]
        write_rows(
            tmp_path / "score_events" / f"{batch_index}.parquet",
            TABLE_SCHEMAS["score_events"],
            records,
        )
        totals.start(*sources, AVAILABLE_NOW_TRIGGER).awaitTermination()
        mean_scores += [row.mean_score for row in totals.read().collect()]
    assert mean_scores == [float("inf"), pytest.approx(0.2, rel=1e-15)]


def test_label_totals_include_newly_ingested_messages(folder, feed, service):
    totals = LabelTotals(folder / "totals")
    for batch_index in range(2):
        feed.deliver(batch_index)
        service.drain()
        totals.start(
            service.score_log, service.table.as_stored(), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    expected_df = (
        flatten_messages(service.table.scan_messages())
        .groupBy("source", "sentiment")
        .agg(F.count("*"), F.avg("score"))
    )
    assert_same_rows(totals.read().collect(), expected_df.collect())


def test_ingests_submissions_from_log_source(odd, odd_dir, folder):
    request_log = FileLog(folder / "requests")
    table = MessageTable(folder / "table")
    payloads_df = odd.table("submissions").selectExpr(
        "string(null) AS message_key", "binary(body) AS payload"
    )
    request_log.publish("gateway", payloads_df)
    query = ingest_stream(
        SubmissionLogSource(request_log),
        table,
        FileLog(folder / "log"),
        folder / "job",
        AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()
    stored_df = table.scan_messages().select("raw_data.*")
    assert_matches_sql(
        stored_df, f"{SHARED_CTES} SELECT text, source FROM accepted", odd_dir
    )


def test_state_partition_count_is_configurable_per_job(odd, folder, tmp_path):
    job = DistinctScores(folder, state_partitions=3)
    job.start(
        odd.source("message_events"), odd.model, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert len(list(tmp_path.glob("progress/checkpoint/state/0/[0-9]*"))) == 3


def test_jobs_preserve_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    streams.stream_trending_terms(spark, odd_dir)
    streams.stream_reject_rates(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_scoring_starts_from_latest_and_resumes_with_new_model(odd, folder, feed):
    job_args = (
        feed.source("message_events"),
        FileLog(folder / "scores"),
        folder / "model",
        folder / "job",
    )
    for batch_index, version in enumerate([1, 1, 5]):
        feed.deliver(batch_index)
        save_model(odd.models[version], folder / "model")
        score_stream(*job_args, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
    expected = [
        (row["partition_no"], row["log_offset"], version)
        for batch_index, version in [(1, 1), (2, 5)]
        for row in feed.rows("message_events", batch_index)
        if brute_force.decode_message(row["payload"])[0] == "ok"
    ]
    scored_df = parse_score_log(job_args[1]).select(
        "partition_no", "log_offset", "model_version"
    )
    assert_same_rows(scored_df.collect(), expected)


def test_streaming_scores_match_batch_predictions_of_trained_model(
    spark, sample_dir, folder
):
    stream_rows = streams.train_then_score_stream(
        spark, sample_dir, folder.path
    ).collect()
    dataset = Dataset(spark, sample_dir)
    columns = ("partition_no", "log_offset", "tweet_id", "predicted", "score")
    trained_rows, deployed_rows = (
        predict(valid_messages(dataset.table("message_events")), model)
        .select(*columns)
        .collect()
        for model in (load_model(folder / "model"), dataset.model)
    )
    assert_same_rows(stream_rows, trained_rows)
    assert len(
        {row[:4] for row in stream_rows} & {row[:4] for row in deployed_rows}
    ) >= 0.65 * len(stream_rows)


def assert_ids_increase_by_batch(feed, table_name, ids, key_fn, lower_bound):
    ids_by_batch = [
        [ids[key_fn(row)] for row in feed.rows(table_name, i) if key_fn(row) in ids]
        for i in range(N_BATCHES)
    ]
    assert (
        lower_bound
        < min(ids_by_batch[0])
        <= max(ids_by_batch[0])
        < min(ids_by_batch[1])
        <= max(ids_by_batch[1])
        < min(ids_by_batch[2])
    )
    assert len(set(ids.values())) == len(ids)


def test_ingestion_publishes_stored_ids_after_log_outage(folder, feed):
    class FailingLog(FileLog):
        def publish(self, part, records):
            raise ConnectionError("the log is down")

    source = feed.source("submissions")
    table = MessageTable(folder / "table")
    feed.deliver(0)
    with pytest.raises(StreamingQueryException, match="the log is down"):
        ingest_stream(
            source,
            table,
            FailingLog(folder / "log"),
            folder / "job",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    stored_rows = table.scan_messages().collect()
    log = FileLog(folder / "log")
    ingest_stream(
        source, table, log, folder / "job", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_same_rows(table.scan_messages().collect(), stored_rows)
    assert stored_rows and sorted(
        int(row.message_key) for row in log.read().collect()
    ) == sorted(row.id for row in stored_rows)


def test_write_back_supports_batch_too_large_to_broadcast(
    spark, sample_dir, monkeypatch
):
    for module in (bounded, key_ranges):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 100)
    result_df = streams.write_back_score_stream(spark, sample_dir)
    assert_matches_sql(result_df, streams_sql.WRITE_BACK_SCORE_STREAM, sample_dir)


def test_compaction_between_batches_preserves_latest_score(odd, odd_dir, folder, feed):
    source = feed.source("score_events")
    table = get_or_create_message_table(odd, folder / "table")

    def compact_and_write_back():
        table.compact()
        write_back_stream(
            source, table, folder / "job", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    feed.run_with_restarts(compact_and_write_back)
    merged_df = table.scan_messages()
    assert_matches_sql(
        flatten_messages(merged_df), streams_sql.WRITE_BACK_SCORE_STREAM, odd_dir
    )
    table.compact()
    assert_same_rows(table.scan_messages().collect(), merged_df.collect())
    assert all("/snapshots/" in path for path in table.scan_messages().inputFiles())
