"""Test the outputs that batch jobs write in addition to their query results."""

import json
from datetime import datetime

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from textscore.jobs import messages as jobs
from textscore.jobs.corpus import CorpusTable
from textscore.operators.events import valid_scores
from textscore.plans import evaluation, messages
from textscore.sources.message_table import MessageTable
from textscore.sources.reports import REPORT_FILE


def get_non_score_members(document):
    members = brute_force.json_object(document) or {}
    return {
        key: brute_force.json_text(members[key])
        for key in members.keys() - {"sentiment", "score"}
    }


@pytest.fixture(scope="module")
def stored(odd_dir):
    return {
        message["id"]: message
        for message in brute_force.read_table(odd_dir, "stored_messages")
    }


@pytest.mark.parametrize(
    "query",
    [
        messages.merge_score_documents,
        messages.backfill_unscored_messages,
        messages.rescore_all_messages,
    ],
)
def test_rewrites_update_only_sentiment_and_score(
    spark, odd_dir, folder, stored, query
):
    query(spark, odd_dir, folder.path)
    rows = [
        row.asDict(recursive=True)
        for row in MessageTable(folder / "table").scan_messages().collect()
    ]
    assert sorted(row["id"] for row in rows) == sorted(stored)
    for row in rows:
        original = stored[row["id"]]
        assert get_non_score_members(row["processed_data"]) == get_non_score_members(
            original["processed_data"]
        )
        assert (row["raw_data"], row["ingested_at"]) == (
            original["raw_data"],
            original["ingested_at"],
        )


def test_backfill_is_idempotent_and_does_not_overwrite_existing_table(odd, folder):
    first_table = MessageTable(folder / "first")
    second_table = MessageTable(folder / "second")
    jobs.backfill(odd.table("stored_messages"), odd.model, first_table)
    jobs.backfill(first_table.scan_messages(), odd.model, second_table)
    assert (
        second_table.scan_messages(jobs.SCORING_AUDIT_SCHEMA)
        .filter("was_scored_now")
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        jobs.backfill(second_table.scan_messages(), odd.model, first_table)


def test_exports_all_messages_as_json(spark, odd_dir, tmp_path, stored):
    messages.list_messages(spark, odd_dir, str(tmp_path))
    records = [
        json.loads(line)
        for file in tmp_path.glob("export/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert len(records) == len(stored)
    for record in records:
        message = stored[record["id"]]
        document = message["processed_data"]
        is_object = brute_force.json_object(document) is not None
        assert record["processedData"] == (
            json.loads(document) if is_object else document
        )
        assert record["rawData"] == message["raw_data"]
        assert datetime.fromisoformat(record["ingestedAt"]) == message["ingested_at"]


@pytest.mark.parametrize(
    "query", [messages.republish_unscored_messages, messages.publish_direct_events]
)
def test_published_payloads_contain_only_expected_fields(spark, odd_dir, query):
    for row in query(spark, odd_dir).collect():
        expected = {
            "tweetId": row.message_key,
            "text": row.text,
            "timestamp": row.event_timestamp,
        }
        assert json.loads(row.payload) == expected


def test_malformed_csv_records_are_quarantined_with_raw_text(odd, folder):
    table = CorpusTable(folder)
    table.load("delivery", odd.table("csv_records"))
    assert sorted(table.posts.read().collect())[:3] == [
        (2, 1, "A, Ltd", "Positive", 'two\r\nlines with "quotes" and \\'),
        (3, 2, None, None, None),
        (4, None, None, None, None),
    ]
    malformed_df = odd.table("csv_records").filter("record_id NOT IN (2, 3, 4, 13)")
    assert_same_rows(table.quarantine.read().collect(), malformed_df.collect())


def test_classification_report_is_written_as_text(spark, odd_dir, tmp_path):
    rows = evaluation.classification_report(spark, odd_dir, str(tmp_path)).collect()
    lines = [
        line.split()
        for line in (tmp_path / REPORT_FILE).read_text().splitlines()
        if line
    ]
    assert lines[0] == ["precision", "recall", "f1", "support"]
    assert [line[0] for line in lines[1:]] == [
        "Negative",
        "Neutral",
        "Positive",
        "accuracy",
        "macro",
        "weighted",
    ]
    assert [line[-2:] for line in lines[1:]] == [
        [f"{row.f1:.4f}", str(row.support)] for row in rows
    ]
