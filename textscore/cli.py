"""The command line: ``python -m textscore <command>``, or ``spark-submit textscore/__main__.py <command>``.

A log is named by a folder or as ``kafka://host:port/topic``. The master and all other Spark settings come from the
environment, as for any Spark application.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from textscore import schemas
from textscore.folders import Folder
from textscore.jobs import messages as message_jobs
from textscore.jobs.training import train_from_csv
from textscore.operators.frames import create_small_df
from textscore.operators.messages import flatten_messages
from textscore.operators.terms import Analyzer
from textscore.operators.training import DEFAULT_CONFIG, TrainingConfig
from textscore.plans import (
    evaluation,
    features,
    insights,
    logs,
    messages,
    streams,
    training,
)
from textscore.sources.csv_corpus import read_labeled_csv, read_quoted_csv
from textscore.sources.logs import FileSource, SubmissionLogSource, Source, open_log
from textscore.sources.message_table import MessageTable
from textscore.sources.mllib import export_pipeline, from_pipeline
from textscore.sources.model_store import load_model, save_model
from textscore.streaming import monitors
from textscore.streaming.ingest import archive_raw_stream, archive_table, ingest_stream
from textscore.streaming.label_totals import LabelTotals
from textscore.streaming.learning import MIN_POSTS, BATCH_TRAINING_CONFIG, train_stream
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
)
from textscore.streaming.scoring import DistinctScores, score_stream
from textscore.streaming.service import Service
from textscore.streaming.unanswered import UnansweredEvents
from textscore.streaming.write_back import write_back_stream

Args = argparse.Namespace
Action = Callable[[Args], None]


def _as_given(spark: SparkSession, value: str) -> str:
    return value


def _make_parquet_source_factory(
    schema: str,
) -> Callable[[SparkSession, str], FileSource]:
    return lambda spark, path: FileSource(Folder(spark, path), schema)


def _submissions(spark: SparkSession, address: str) -> Source:
    if address.startswith("kafka://"):
        return SubmissionLogSource(open_log(spark, address))
    return FileSource(Folder(spark, address), schemas.SUBMISSIONS)


def _table(spark: SparkSession, path: str) -> MessageTable:
    return MessageTable(Folder(spark, path))


# Every argument that some command takes: what it names, and how to open it.
_RESOURCES: dict[str, tuple[str, Callable[[SparkSession, str], object]]] = {
    "training": ("CSV file or folder of training posts", _as_given),
    "validation": ("CSV file or folder of validation posts", _as_given),
    "mllib": ("folder of a saved PipelineModel", _as_given),
    "data": ("folder of the service's Parquet tables", _as_given),
    "run": ("name of this run; repeating it adds nothing", _as_given),
    "model": ("model folder", Folder),
    "progress": ("folder for the job's position and what it keeps for itself", Folder),
    "rejected": ("folder for rejected input", Folder),
    "output": ("new folder for the result", Folder),
    "message_log": ("log of message events", open_log),
    "score_log": ("log of score events", open_log),
    "submissions": (
        "folder of Parquet submissions, or a Kafka topic of request bodies",
        _submissions,
    ),
    "backlog": (
        "Parquet submissions",
        _make_parquet_source_factory(schemas.SUBMISSIONS),
    ),
    "records": (
        "Parquet log records",
        _make_parquet_source_factory(schemas.LOG_RECORDS),
    ),
    "message_records": (
        "Parquet records of the message log",
        _make_parquet_source_factory(schemas.LOG_RECORDS),
    ),
    "score_records": (
        "Parquet records of the score log",
        _make_parquet_source_factory(schemas.LOG_RECORDS),
    ),
    "posts": (
        "folder of labelled Parquet posts",
        _make_parquet_source_factory(schemas.LABELED_POSTS),
    ),
    "table": ("message table", _table),
    "new_table": ("message table to create", _table),
    "archive": (
        "archive table",
        lambda spark, path: archive_table(Folder(spark, path)),
    ),
}

# Each monitor with its arguments, and the way from those to what its start method takes.
_MONITORS: dict[type, tuple[list[str], Callable[[Args], list]]] = {
    monitors.HourlySentiment: (
        ["message_log", "model"],
        lambda args: [args.message_log, load_model(args.model)],
    ),
    monitors.NegativeSpikes: (
        ["message_log", "model"],
        lambda args: [args.message_log, load_model(args.model)],
    ),
    monitors.TrendingTerms: (
        ["message_log"],
        lambda args: [args.message_log, Analyzer.of()],
    ),
    monitors.DistinctMessages: (["message_log"], lambda args: [args.message_log]),
    monitors.RejectRates: (
        ["submissions", "message_log", "score_log"],
        lambda args: [args.submissions, args.message_log, args.score_log],
    ),
    DistinctScores: (
        ["message_log", "model"],
        lambda args: [args.message_log, load_model(args.model)],
    ),
    UnansweredEvents: (
        ["message_log", "score_log"],
        lambda args: [args.message_log, args.score_log],
    ),
    LabelTotals: (
        ["score_log", "table"],
        lambda args: [args.score_log, args.table.as_stored()],
    ),
}


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries of ``textscore.plans`` by name."""
    return {
        name: function
        for module in (
            evaluation,
            features,
            insights,
            logs,
            messages,
            streams,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_trigger(args: Args) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if args.until_caught_up else ONE_SECOND_TRIGGER


def _build_training_config(args: Args) -> TrainingConfig:
    return TrainingConfig(
        **{field.name: getattr(args, field.name) for field in fields(TrainingConfig)}
    )


def train(args: Args) -> None:
    """Train a model from labelled CSV files, report its validation quality and save it."""
    analyzer = Analyzer.of().keeping_negations() if args.negations else Analyzer.of()
    read_csv = read_labeled_csv if args.line_per_record else read_quoted_csv
    quality = train_from_csv(
        args.training,
        args.validation,
        args.model,
        analyzer,
        _build_training_config(args),
        read_csv,
    )
    print(
        f"validation posts: {quality.n_rows}\naccuracy: {quality.accuracy}\nweighted F1: {quality.weighted_f1}"
    )


def import_model(args: Args) -> None:
    """Put a classifier that was saved as an MLlib pipeline into service."""
    save_model(from_pipeline(args.spark, PipelineModel.load(args.mllib)), args.model)


def export_model(args: Args) -> None:
    """Save the model as an MLlib pipeline, for a job that has only Spark."""
    export_pipeline(load_model(args.model), Folder(args.spark, args.mllib))


def ingest(args: Args) -> None:
    """Validate submissions as they arrive, store them and publish a message event for each."""
    ingest_stream(
        args.submissions,
        args.table,
        args.message_log,
        args.progress,
        _get_trigger(args),
    ).awaitTermination()


def score(args: Args) -> None:
    """Publish a score event for every message event."""
    job = score_stream(
        args.message_log,
        args.score_log,
        args.model,
        args.progress,
        args.start,
        _get_trigger(args),
    )
    job.awaitTermination()


def write_back(args: Args) -> None:
    """Write score events onto their stored messages."""
    write_back_stream(
        args.score_log, args.table, args.progress, _get_trigger(args)
    ).awaitTermination()


def archive(args: Args) -> None:
    """Copy the raw payloads of the message log into a flat table."""
    archive_raw_stream(
        args.message_log, args.archive, args.progress, _get_trigger(args)
    ).awaitTermination()


def serve(args: Args) -> None:
    """Run ingest, score and write-back in one application."""
    service = Service(
        args.submissions,
        args.table,
        args.message_log,
        args.score_log,
        args.model,
        args.progress,
    )
    if args.until_caught_up:
        service.drain()
    else:
        with service.running():
            args.spark.streams.awaitAnyTermination()


def learn(args: Args) -> None:
    """Keep improving the saved model from labelled posts as they arrive."""
    job = train_stream(
        args.posts,
        args.model,
        args.progress,
        _get_trigger(args),
        _build_training_config(args),
        args.min_posts,
    )
    job.awaitTermination()


def monitor(args: Args) -> None:
    """Run a monitor, and show the start of its result when it stops."""
    job = args.monitor(args.progress)
    job.start(*_MONITORS[args.monitor][1](args), _get_trigger(args)).awaitTermination()
    job.read().show(truncate=60)


def publish(args: Args) -> None:
    """Publish ready-made message events without validating or storing them."""
    message_jobs.publish_direct(
        args.records.read(), args.message_log, args.rejected, args.run
    )


def republish(args: Args) -> None:
    """Publish message events again for all unscored messages."""
    message_jobs.republish_unscored(
        args.table.scan_messages(), args.message_log, args.run
    )


def load(args: Args) -> None:
    """Store a backlog of submissions under consecutive ids."""
    message_jobs.bulk_load(args.backlog.read(), args.table, args.rejected, args.run)


def merge(args: Args) -> None:
    """Copy the message table with a whole score log merged in."""
    scores = args.records.read()
    message_jobs.merge_score_log(
        args.table.scan_messages(), scores, args.new_table, args.rejected, args.run
    )


def rebuild(args: Args) -> None:
    """Recover a lost message table from the two logs."""
    message_jobs.rebuild(
        args.message_records.read(),
        args.score_records.read(),
        args.new_table,
        args.rejected,
    )


def backfill(args: Args) -> None:
    """Copy the message table, scoring the messages that have no label."""
    message_jobs.backfill(
        args.table.scan_messages(), load_model(args.model), args.new_table
    )


def rescore(args: Args) -> None:
    """Copy the message table, scoring all messages anew, and show how the labels moved."""
    message_jobs.rescore(
        args.table.scan_messages(), load_model(args.model), args.new_table
    ).show(100, truncate=False)


def compact(args: Args) -> None:
    """Patch the scores written back so far into a snapshot of the table, for faster reading."""
    args.table.compact()


def export(args: Args) -> None:
    """Write every message as a line of JSON."""
    message_jobs.export_messages(args.table.scan_messages(), args.output)


def show(args: Args) -> None:
    """Show messages with their labels: those with some ids, those stored in a period, or else the newest."""
    if args.ids:
        rows = args.table.lookup(
            create_small_df(args.spark, [(number,) for number in args.ids], "id bigint")
        )
    else:
        rows = (
            args.table.ingested_between(*args.between)
            if args.between
            else args.table.newest(args.rows)
        )
    flatten_messages(rows).orderBy("id", ascending=False).show(args.rows, truncate=60)


def query(args: Args) -> None:
    """Run a ready-made query. Its rows go to OUTPUT/result, and what its job writes to OUTPUT/job."""
    function = get_builtin_queries()[args.name]
    job = (
        {"out_dir": (args.output / "job").path}
        if "out_dir" in inspect.signature(function).parameters
        else {}
    )
    function(args.spark, args.data, **job).write.parquet((args.output / "result").path)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="textscore", description=__doc__.split("\n\n")[1].replace("``", "")
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Action, *resources: str, named_after: type | None = None
    ) -> argparse.ArgumentParser:
        subject = named_after or action
        command = commands.add_parser(
            _to_kebab_case(subject.__name__),
            help=_get_doc_summary(subject),
            description=_get_doc_summary(subject),
        )
        command.set_defaults(action=action)
        for name in resources:
            command.add_argument(
                f"--{_to_kebab_case(name)}", required=True, help=_RESOURCES[name][0]
            )
        if "progress" in resources:
            command.add_argument(
                "--until-caught-up",
                action="store_true",
                help="stop once the input is used up",
            )
        return command

    def with_settings(
        command: argparse.ArgumentParser, defaults: TrainingConfig
    ) -> argparse.ArgumentParser:
        for name, default in vars(defaults).items():
            command.add_argument(
                f"--{_to_kebab_case(name)}",
                type=type(default),
                default=default,
                help="%(default)s",
            )
        return command

    trainer = with_settings(
        add(train, "training", "validation", "model"), DEFAULT_CONFIG
    )
    trainer.add_argument(
        "--negations", action="store_true", help="keep negations and learn word pairs"
    )
    trainer.add_argument(
        "--line-per-record",
        action="store_true",
        help="read line by line and tolerate damage",
    )
    add(import_model, "mllib", "model")
    add(export_model, "model", "mllib")
    add(ingest, "submissions", "table", "message_log", "progress")
    add(score, "message_log", "score_log", "model", "progress").add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where the first run begins",
    )
    add(write_back, "score_log", "table", "progress")
    add(serve, "submissions", "table", "message_log", "score_log", "model", "progress")
    add(archive, "message_log", "archive", "progress")
    learner = with_settings(
        add(learn, "posts", "model", "progress"), BATCH_TRAINING_CONFIG
    )
    learner.add_argument(
        "--min-posts",
        type=int,
        default=MIN_POSTS,
        help="posts to wait for before an update",
    )
    for job, (resources, _) in _MONITORS.items():
        add(monitor, *resources, "progress", named_after=job).set_defaults(monitor=job)
    add(publish, "records", "message_log", "rejected", "run")
    add(republish, "table", "message_log", "run")
    add(load, "backlog", "table", "rejected", "run")
    add(merge, "table", "records", "new_table", "rejected", "run")
    add(rebuild, "message_records", "score_records", "new_table", "rejected")
    add(backfill, "table", "model", "new_table")
    add(rescore, "table", "model", "new_table")
    add(compact, "table")
    add(export, "table", "output")
    viewer = add(show, "table")
    viewer.add_argument("--rows", type=int, default=20)
    choice = viewer.add_mutually_exclusive_group()
    choice.add_argument("--ids", type=int, nargs="+")
    choice.add_argument(
        "--between",
        type=datetime.fromisoformat,
        nargs=2,
        metavar="TIME",
        help="start and end, in UTC",
    )
    runner = add(query, "data", "output")
    runner.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="one of the queries below",
    )
    runner.formatter_class = argparse.RawDescriptionHelpFormatter
    runner.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(function)}"
        for name, function in get_builtin_queries().items()
    )
    return parser


def _to_kebab_case(name: str) -> str:
    return re.sub(r"_|(?<=[a-z])(?=[A-Z])", "-", name).lower()


def _get_doc_summary(subject: Callable) -> str:
    return subject.__doc__.splitlines()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("textscore").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"textscore {_to_kebab_case(args.action.__name__)}"
    ).getOrCreate()
    opened = {
        name: _RESOURCES[name][1](spark, value)
        for name, value in vars(args).items()
        if name in _RESOURCES
    }
    args.action(Args(**vars(args) | opened, spark=spark))
