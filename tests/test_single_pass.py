"""Tests that batch jobs writing both valid and rejected records parse each record only once."""

import pytest
from pyspark.sql import functions as F

from textscore.jobs.corpus import CorpusTable
from textscore.jobs.messages import merge_score_log, publish_direct, rebuild
from textscore.sources.logs import FileLog
from textscore.sources.message_table import MessageTable


def load_corpus(records, data, folder):
    CorpusTable(folder).load("run", records)


def publish(records, data, folder):
    publish_direct(records, FileLog(folder / "log"), folder / "rejected", "run")


def merge(records, data, folder):
    merge_score_log(
        data.table("stored_messages"),
        records,
        MessageTable(folder / "new"),
        folder / "rejected",
        "run",
    )


def recover(records, data, folder):
    rebuild(
        data.table("message_events"),
        records,
        MessageTable(folder / "new"),
        folder / "rejected",
    )


@pytest.mark.parametrize(
    ("job", "table", "raw_col"),
    [
        (load_corpus, "csv_records", "csv_text"),
        (publish, "message_events", "payload"),
        (merge, "score_events", "payload"),
        (recover, "score_events", "payload"),
    ],
)
def test_each_record_is_read_once(spark, odd, folder, job, table, raw_col):
    records_df = odd.table(table)
    read_counter = spark.sparkContext.accumulator(0)

    @F.arrow_udf(records_df.schema[raw_col].dataType)
    def count_reads(values):
        read_counter.add(len(values))
        return values

    job(records_df.withColumn(raw_col, count_reads(raw_col)), odd, folder)
    assert read_counter.value == records_df.count() > 0
