"""Test the CLI end to end, from model training to table compaction and export."""

import pytest

from textscore.cli import build_parser, main
from textscore.operators.messages import flatten_messages
from textscore.sources.csv_corpus import write_labeled_csv
from textscore.sources.message_table import MessageTable
from textscore.streaming.ingest import archive_table
from textscore.streaming.label_totals import LabelTotals
from textscore.streaming.monitors import HourlySentiment


@pytest.fixture
def run(spark, odd, odd_dir, tmp_path):
    def run_command(command: str) -> None:
        main(
            command.format(
                data=odd_dir, submissions=f"{odd_dir}/submissions.parquet", out=tmp_path
            ).split()
        )

    write_labeled_csv(odd.table("training_posts"), f"{tmp_path}/posts")
    run_command(
        "train --training {out}/posts --validation {out}/posts --model {out}/model --max-iter 5"
    )
    return run_command


def assert_all_scored(table_folder) -> int:
    rows = flatten_messages(MessageTable(table_folder).scan_messages()).collect()
    assert rows and all(row.sentiment for row in rows)
    return len(rows)


def test_serve_compact_and_export(spark, run, folder, capsys):
    run(
        "serve --submissions {submissions} --table {out}/table --message-log {out}/messages --score-log {out}/scores"
        " --model {out}/model --progress {out}/service --until-caught-up"
    )
    run(
        "archive --message-log {out}/messages --archive {out}/archive --progress {out}/archiving --until-caught-up"
    )
    run("compact --table {out}/table")
    run("export --table {out}/table --output {out}/export")
    run("show --table {out}/table --rows 1")
    run("show --table {out}/table --ids 1 2")
    run("show --table {out}/table --between 2026-03-08T00:00 2026-03-08T01:00")
    run("export-model --model {out}/model --mllib {out}/pipeline")
    run(
        "rebuild --message-records {out}/messages --score-records {out}/scores --new-table {out}/new"
        " --rejected {out}/unusable"
    )
    run(
        "hourly-sentiment --message-log {out}/messages --model {out}/model --progress {out}/hourly --until-caught-up"
    )
    run(
        "label-totals --score-log {out}/scores --table {out}/table --progress {out}/totals --until-caught-up"
    )
    run(
        "learn --posts {data}/training_posts.parquet --model {out}/model --progress {out}/learning --until-caught-up"
    )
    n_messages = assert_all_scored(folder / "table")
    assert assert_all_scored(folder / "new") == n_messages
    assert spark.read.json((folder / "export").path).count() == n_messages
    assert archive_table(folder / "archive").read().count() == n_messages
    assert (
        sum(row.n_events for row in HourlySentiment(folder / "hourly").read().collect())
        == n_messages
    )
    assert (
        sum(
            row.n_messages
            for row in LabelTotals(folder / "totals").read().collect()
            if row.sentiment
        )
        == n_messages
    )
    assert "ingested_at" in capsys.readouterr().out


def test_batch_and_streaming_backlog_scoring_match(run, folder):
    run(
        "load --backlog {submissions} --table {out}/table --rejected {out}/rejected --run backlog"
    )
    run("backfill --table {out}/table --model {out}/model --new-table {out}/filled")
    run("rescore --table {out}/filled --model {out}/model --new-table {out}/rescored")
    run("republish --table {out}/table --message-log {out}/first --run retry")
    run(
        "publish --records {out}/first --message-log {out}/messages --rejected {out}/refused --run copy"
    )
    run(
        "score --message-log {out}/messages --score-log {out}/scores --model {out}/model --progress {out}/scoring"
        " --start earliest --until-caught-up"
    )
    run(
        "merge --table {out}/table --records {out}/scores --new-table {out}/merged --rejected {out}/unused --run all"
    )
    run(
        "write-back --score-log {out}/scores --table {out}/table --progress {out}/writing --until-caught-up"
    )
    assert_all_scored(folder / "table")
    tables = [MessageTable(folder / name) for name in ("table", "merged", "rescored")]
    streamed, merged, rescored = (
        sorted(flatten_messages(table.scan_messages()).collect()) for table in tables
    )
    assert streamed == merged == rescored


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    main(
        ["query", "classification_report", "--data", odd_dir, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6 and any(
        (tmp_path / "job").iterdir()
    )


def test_help_lists_commands():
    assert all(
        command in build_parser().format_help()
        for command in ("write-back", "negative-spikes")
    )
