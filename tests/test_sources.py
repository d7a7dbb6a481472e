"""Tests for file, table and log sources. Kafka and JDBC tests cover only connector options and row conversion."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.test_plans_scale import settings
from textscore import schemas
from textscore.folders import create_scratch_folder
from textscore.operators.bounded import collect_bounded
from textscore.operators.corpus import prepare_posts
from textscore.operators.frames import create_small_df
from textscore.sources import csv_corpus
from textscore.sources.csv_corpus import (
    read_labeled_csv,
    read_quoted_csv,
    write_labeled_csv,
)
from textscore.sources.jdbc import JdbcMessages, from_database, to_database
from textscore.sources.logs import FileLog, from_kafka, open_log, to_kafka
from textscore.sources.result_table import ResultTable


def test_csv_lines_are_parsed_permissively(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    expected_by_line = {
        '1,"A, Ltd",Positive," padded "': [(1, "A, Ltd", "Positive", " padded ")],
        "2,a": [(2, "a", None, None)],
        "3,a,b,c,extra": [(3, "a", "b", "c")],
        '4.5,,"", ': [(None, None, None, " ")],
        '5,a,b,"say \\"hi\\""': [(5, "a", "b", 'say "hi"')],
        '6,a,b,"say ""hi"" now"': [(6, "a", "b", '"say ""hi"" now"')],
        '7,a,b,"two\r\nlines"': [(7, "a", "b", "two"), (None, None, None, None)],
        "8,a,b,c" + ",x" * 30_000: [(8, "a", "b", "c")],
        "": [],
    }
    (tmp_path / "posts.csv").write_bytes(
        "".join(f"{line}\n" for line in expected_by_line).encode()
    )
    assert read_labeled_csv(spark, str(tmp_path)).collect() == [
        row for rows in expected_by_line.values() for row in rows
    ]


@pytest.fixture(params=["small files", "large files"])
def file_size(request, monkeypatch):
    if request.param == "large files":
        monkeypatch.setattr(csv_corpus, "MAX_WHOLE_FILE_BYTES", 0)


def test_quoted_csv_round_trip_preserves_text(spark, folder, file_size):
    texts = [
        "a\r\nb",
        "\rc\n",
        ' "quoted", ',
        '\\"',
        "ends in \\",
        '""',
        " ",
        "\t",
        "#a",
        "\x00 \U0001f600",
        None,
    ]
    rows = [(i or None, "A, Ltd", "Positive ", text) for i, text in enumerate(texts)]
    posts_df = create_small_df(spark, rows, schemas.LABELED_POSTS)
    write_labeled_csv(posts_df, (folder / "csv").path)
    assert_same_rows(
        read_quoted_csv(spark, (folder / "csv").path).collect(), posts_df.collect()
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_csv_supports_lf_and_crlf_as_terminators_and_within_fields(
    spark, tmp_path, file_size, ending
):
    records = [
        '0,a,b,"two\r\nlines"',
        "1,a,b,plain",
        "2,a,b,",
        "",
        '3,"a\n\nb",b,"two\n""lines""\r"',
        "",
    ]
    (tmp_path / "posts.csv").write_bytes(ending.join(records).encode())
    texts = [
        row.text for row in sorted(read_quoted_csv(spark, str(tmp_path)).collect())
    ]
    assert texts == ["two\r\nlines", "plain", None, 'two\n"lines"\r']


@pytest.mark.parametrize("record", ['0,a,b,"never closed', '0,a,b,5" nail', "0,a,b"])
def test_malformed_csv_record_raises(spark, tmp_path, file_size, record):
    # The first record is intentionally malformed.
    (tmp_path / "posts.csv").write_text(
        "\n".join([record, *(f"{i},a,b,fine" for i in range(1, 1000))])
    )
    with pytest.raises(Exception, match=f"Damaged CSV record in .*posts.csv: {record}"):
        prepare_posts(read_quoted_csv(spark, str(tmp_path))).collect()


def test_single_file_is_read_in_parallel_regardless_of_block_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_corpus, "MAX_WHOLE_FILE_BYTES", 1500)
    texts = ["line\n" * (i % 7) + '"end"' for i in range(300)] + ["long\n" * 2000]
    records = [f'{i},a,b,"{text.replace('"', '""')}"\n' for i, text in enumerate(texts)]
    (tmp_path / "posts.csv").write_text("".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = (
            read_quoted_csv(spark, str(tmp_path))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [row.text for row in sorted(rows)] == texts and len(
        {row.task for row in rows}
    ) >= 8


def test_publish_does_not_overwrite_existing_file(folder):
    folder.publish_text("note", "first \xe9")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "first \xe9")


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first.path.startswith(checkpoint_dir) and first.path != second.path


def test_result_table_keeps_latest_row_per_key_and_limits_parts_read(spark, folder):
    table = ResultTable(folder, "key string, n int", ["key"], snapshot_every=3)
    expected = {}
    for revision, key in enumerate(["a", None, "a", "b", None, "c", "b", "a"]):
        for n in (revision, -1):
            table.upsert(
                revision, create_small_df(spark, [(key, n)], "key string, n int")
            )
        expected[key] = revision
        assert_same_rows(table.read().collect(), expected.items())
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 3


def test_snapshot_excludes_closed_rows(spark, folder):
    schema = "key int, is_open boolean"
    table = ResultTable(folder, schema, ["key"], snapshot_every=2, is_live="is_open")
    for revision, rows in enumerate(
        [[(1, True), (2, True)], [(1, False)], [(3, True)]]
    ):
        table.upsert(revision, create_small_df(spark, rows, schema))
    assert sorted(
        row.key for row in spark.read.parquet(*table.read().inputFiles()).collect()
    ) == [2, 3]


def test_file_log_partitions_by_key_and_assigns_increasing_offsets(spark, folder):
    log = open_log(spark, folder.path)
    records_df = spark.range(60).selectExpr(
        "string(nullif(id % 6, 0)) AS message_key", "binary('x') AS payload"
    )
    for part in ("one", "one", "two"):
        log.publish(part, records_df.withColumn("part", F.lit(part)))
    rows = FileLog(folder).read("part string").collect()
    assert len({row.log_offset for row in rows}) == len(rows) == 120
    assert [row.part for row in sorted(rows, key=lambda row: row.log_offset)] == [
        "one"
    ] * 60 + ["two"] * 60
    assert (
        len({(row.message_key, row.partition_no) for row in rows if row.message_key})
        == 5
    )
    assert {row.partition_no for row in rows if row.message_key is None} == {0, 1, 2}


def test_kafka_options(spark):
    # Placeholder address; no connection is made.
    log = open_log(
        spark, "kafka://broker.example:9092/messages?minPartitions=64&kafka.acks=all"
    )
    client_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "all",
    }
    assert log.write_options() == client_options | {"topic": "messages"}
    assert log.read_options("latest") == client_options | {
        "subscribe": "messages",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }


def test_kafka_row_conversion(spark):
    consumed_df = spark.sql(
        "SELECT binary('7') AS key, binary('{}') AS value, 2 AS partition, 9L AS offset,"
        " TIMESTAMP '2026-03-08 02:30:00.5Z' AS timestamp"
    )
    records_df = from_kafka(consumed_df)
    assert records_df.dtypes == create_small_df(spark, [], schemas.LOG_RECORDS).dtypes
    assert records_df.first() == (
        "7",
        9,
        2,
        datetime(2026, 3, 8, 2, 30, 0, 500000),
        b"{}",
    )
    produced_df = to_kafka(records_df.select("message_key", "payload", "log_offset"))
    assert produced_df.first() == ("7", b"{}", [("log_offset", b"9")])
    assert to_kafka(records_df.select("message_key", "payload")).first().headers == []


def test_jdbc_row_conversion_and_options(spark, odd):
    messages_df = odd.table("stored_messages")
    assert_same_rows(
        from_database(to_database(messages_df)).collect(), messages_df.collect()
    )
    # Placeholder address; no connection is made.
    table = JdbcMessages(
        spark, "jdbc:postgresql://db.example/app", "messages", {"numPartitions": "4"}
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "1",
        "upperBound": "9",
        "numPartitions": "4",
    }
    assert partition_options.items() <= table.scan_options(1, 9).items()
    assert table.append_options()["dbtable"] == "messages"


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "labels")) == 3
    with pytest.raises(ValueError, match="more than 3 labels"):
        collect_bounded(spark.range(4), 3, "labels")
