"""Read the service's tables from a data folder, where each is a file or directory named ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textscore import schemas
from textscore.folders import Folder
from textscore.operators.bounded import collect_bounded
from textscore.operators.model import Model
from textscore.operators.terms import Analyzer
from textscore.sources.logs import FileSource
from textscore.sources.model_store import latest_model_from_tables, models_from_tables

TABLE_SCHEMAS = {
    "training_posts": schemas.LABELED_POSTS,
    "validation_posts": schemas.LABELED_POSTS,
    "labelled_feed": schemas.LABELED_POSTS,
    "feed_validation_posts": schemas.LABELED_POSTS,
    "polarity_posts": schemas.POLARITY_POSTS,
    "documents": schemas.DOCUMENTS,
    "csv_records": schemas.CSV_RECORDS,
    "submissions": schemas.SUBMISSIONS,
    "stored_messages": schemas.MESSAGES,
    "feedback_messages": schemas.MESSAGES,
    "message_events": schemas.LOG_RECORDS,
    "score_events": schemas.LOG_RECORDS,
    "model_classes": schemas.MODEL_CLASSES,
    "model_terms": schemas.MODEL_TERMS,
    "stop_words": schemas.STOP_WORDS,
}

MAX_STOP_WORDS = 100_000

# At this much Parquet per task, parsing and cleaning cost more than the overhead of a shuffle.
_MIN_BYTES_PER_TASK = 2**17
# Approximate size of a Parquet row group, the smallest unit Spark can assign to a task.
_ROW_GROUP_BYTES = 2**26


class Dataset:
    """Typed access to the tables of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._root = Folder(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without repartitioning."""
        return self._root.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._folder(name).path
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if it has too few files to use all cores.

        Tables with many files, which includes all large tables, are returned without a shuffle.
        """
        df = self.table(name)
        n_partitions = self._tasks_if_too_few(name)
        return df.repartition(n_partitions) if n_partitions else df

    def source(self, name: str) -> FileSource:
        """Return a table as a streaming source, with the same repartitioning as ``spread``."""
        return FileSource(
            self._folder(name), TABLE_SCHEMAS[name], self._tasks_if_too_few(name)
        )

    @cached_property
    def analyzer(self) -> Analyzer:
        """A unigram analyzer that removes the dataset's stop words."""
        return Analyzer.of(
            row.word
            for row in collect_bounded(
                self.table("stop_words"), MAX_STOP_WORDS, "stop words"
            )
        )

    @cached_property
    def models(self) -> dict[int, Model]:
        """All model versions, oldest first."""
        return models_from_tables(
            self.table("model_classes"), self.table("model_terms"), self.analyzer
        )

    @cached_property
    def model(self) -> Model:
        """The current model, which is the highest version."""
        return latest_model_from_tables(
            self.table("model_classes"), self.table("model_terms"), self.analyzer
        )

    def _folder(self, name: str) -> Folder:
        return self._root / f"{name}.parquet"

    def _tasks_if_too_few(self, name: str) -> int | None:
        n_cores, (n_files, n_bytes) = (
            self._root.spark.sparkContext.defaultParallelism,
            self._folder(name).size(),
        )
        if 2 * n_files > n_cores:
            return None
        n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
        return (
            n_tasks
            if n_tasks >= 2 * max(n_files, n_bytes // _ROW_GROUP_BYTES)
            else None
        )
