"""Tests for message table compaction, file pruning and concurrent writes."""

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from textscore import schemas
from textscore.jobs.messages import bulk_load
from textscore.operators.frames import create_small_df
from textscore.operators.messages import flatten_messages
from textscore.plans.messages import rebuild_message_table
from textscore.sources.logs import FileLog
from textscore.sources.message_table import MessageTable
from textscore.sources.model_store import save_model
from textscore.streaming.ingest import ingest_stream
from textscore.streaming.runner import AVAILABLE_NOW_TRIGGER, catch_up
from textscore.streaming.service import Service


def messages(spark, start: int, stop: int):
    """Create messages with IDs in [start, stop), where message n is ingested n minutes after 2026-03-01 00:00."""
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "id",
        "named_struct('text', 'hello', 'source', 'web') AS raw_data",
        "string(null) AS processed_data",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2026-03-01') AS ingested_at",
    )


def score(spark, message_id: int, label: str, day: int = 2):
    return create_small_df(
        spark, [(message_id, label, 0.5, datetime(2026, 3, day), 0, 0)], schemas.SCORES
    )


@pytest.fixture
def table(spark, folder) -> MessageTable:
    """Return a table of 100 messages compacted into 10 ID ranges."""
    table = MessageTable(folder, rows_per_range=10)
    table.fill(messages(spark, 0, 100))
    table.compact()
    return table


def test_compaction_rewrites_only_changed_ranges(spark, table):
    files_before = set(table.scan_messages().inputFiles())
    table.record_scores("one", score(spark, 42, "POSITIVE"))
    table.append_messages("more", messages(spark, 100, 105))
    expected_rows = table.scan_messages().collect()
    assert (table.compact(), table.compact()) == (2, 2)
    assert (
        len(files_before),
        len(files_before & set(table.scan_messages().inputFiles())),
    ) == (10, 8)
    assert_same_rows(table.scan_messages().collect(), expected_rows)


def test_lookups_prune_irrelevant_files(spark, table):
    table.record_scores("near", score(spark, 42, "POSITIVE"))
    table.record_scores("far", score(spark, 7, "NEGATIVE"))
    table.append_messages("more", messages(spark, 100, 105))
    by_id_df = table.lookup(spark.range(42, 43))
    assert len(by_id_df.inputFiles()) == 2 and flatten_messages(by_id_df).select(
        "id", "sentiment"
    ).collect() == [(42, "POSITIVE")]
    by_time_df = table.ingested_between(
        datetime(2026, 3, 1, 0, 21), datetime(2026, 3, 1, 0, 23)
    )
    latest_df = table.newest(7)
    assert [row.id for row in sorted(by_time_df.collect())] == [21, 22]
    assert [row.id for row in latest_df.collect()] == list(range(104, 97, -1))
    assert [
        sum("/scores/" not in path for path in df.inputFiles())
        for df in (by_time_df, latest_df)
    ] == [1, 2]


def test_running_service_compacts_automatically(odd, folder):
    save_model(odd.model, folder / "model")
    table = MessageTable(folder / "table")
    logs = [FileLog(folder / name) for name in ("messages", "scores")]
    service = Service(
        odd.source("submissions"),
        table,
        *logs,
        folder / "model",
        folder / "progress",
        compact_after=1
    )
    with service.running() as stages:
        for stage in stages:
            catch_up(stage)
        deadline = time.monotonic() + 120
        while not all(
            "/snapshots/" in path for path in table.scan_messages().inputFiles()
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
    assert {
        row.sentiment is not None
        for row in flatten_messages(table.scan_messages()).collect()
    } == {True}


def test_bulk_load_during_micro_batch_gets_distinct_ids(odd, odd_dir, folder):
    class TableWithConcurrentLoad(MessageTable):
        def append_messages(self, part, df):
            bulk_load(
                odd.table("submissions"),
                MessageTable(folder / "table"),
                folder / "rejected",
                "backlog",
            )
            super().append_messages(part, df)

    table = TableWithConcurrentLoad(folder / "table")
    log = FileLog(folder / "log")
    ingest_stream(
        odd.source("submissions"), table, log, folder / "job", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    submissions = brute_force.read_table(odd_dir, "submissions")
    statuses = [
        brute_force.validate_submission(submission["body"])[0]
        for submission in submissions
    ]
    ids = [row.id for row in table.scan_messages().collect()]
    assert len(set(ids)) == len(ids) == 2 * statuses.count("accepted")


def test_concurrent_writers_claim_disjoint_id_ranges(folder):
    with ThreadPoolExecutor(8) as pool:
        start_ids = list(
            pool.map(lambda _: MessageTable(folder).claim_ids(10), range(48))
        )
    assert sorted(start_ids) == list(range(0, 480, 10))
