"""Streaming aggregations whose current result is materialized in a table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.operators.frames import increment_totals
from textscore.sources.result_table import ResultTable
from textscore.streaming.runner import Batch, Trigger, start_or_resume_stream

# For state that grows with the data: keep it off the heap, and checkpoint only what a batch changed.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A small state store receives only partial aggregates, so one partition can serve many cores.
_CORES_PER_SMALL_PARTITION = 16


def state_settings(
    spark: SparkSession, is_large: bool, n_partitions: int | None = None
) -> dict[str, str]:
    """Return the Spark settings for a stateful job.

    Every state partition writes checkpoint files in every batch, so the partition count is based on the core count
    rather than the session's shuffle partitions. It cannot change after the job's first start; pass ``n_partitions``
    if the cluster will grow.
    """
    n_cores = spark.sparkContext.defaultParallelism
    default = n_cores if is_large else math.ceil(n_cores / _CORES_PER_SMALL_PARTITION)
    return {"spark.sql.shuffle.partitions": str(n_partitions or default)} | (
        _ROCKSDB_STATE_SETTINGS if is_large else {}
    )


class RunningAggregate:
    """Base class for monitors. A folder holds the job's checkpoint and a result table that other processes may read.

    There is no watermark, because late records must always be counted. The state still stays small, as it is keyed
    by hour or day rather than by record.
    """

    schema: str
    keys: Sequence[str]
    has_large_state = False

    def __init__(self, folder: Folder, state_partitions: int | None = None):
        self._settings = state_settings(
            folder.spark, self.has_large_state, state_partitions
        )
        self._progress = folder / "progress"
        self._result = ResultTable(folder / "result", self.schema, self.keys)

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self._result.read()

    def _keep_up_to_date(
        self, aggregated: DataFrame, trigger: Trigger
    ) -> StreamingQuery:
        def upsert(batch: Batch) -> None:
            if self._result.has(batch.number):
                batch.discard()
            else:
                self._result.upsert(batch.number, batch.rows)

        return start_or_resume_stream(
            aggregated, self._progress, upsert, trigger, "update", self._settings
        )

    def _keep_adding(
        self,
        stream: DataFrame,
        increments_fn: Callable[[DataFrame], DataFrame],
        trigger: Trigger,
    ) -> StreamingQuery:
        """Add each batch's increments to the running totals.

        ``increments_fn`` receives a batch DataFrame, so streaming join restrictions do not apply.
        """

        def update_totals(batch: Batch) -> None:
            self._result.upsert(
                batch.number,
                increment_totals(
                    self._result.read(), increments_fn(batch.rows), self.keys
                ),
            )

        return start_or_resume_stream(stream, self._progress, update_totals, trigger)
