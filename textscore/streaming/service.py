"""End-to-end service: submissions -> message table -> message log -> score log -> message table."""

import logging
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql.streaming import StreamingQuery

from textscore.folders import Folder
from textscore.sources.logs import FileLog, Log, Source
from textscore.sources.message_table import MessageTable
from textscore.streaming.ingest import ingest_stream
from textscore.streaming.runner import (
    ONE_SECOND_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
)
from textscore.streaming.scoring import score_stream
from textscore.streaming.write_back import write_back_stream

logger = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 1.0


@dataclass(frozen=True)
class Service:
    """Three streaming jobs that share only the table and the two logs, each with its own checkpoint.

    The table is compacted after every ``compact_after`` new parts, which limits how many a reader has to merge.
    """

    submissions: Source
    table: MessageTable
    message_log: Log
    score_log: Log
    model_folder: Folder
    progress: Folder
    compact_after: int = 200

    @classmethod
    def in_folder(
        cls,
        root: Folder,
        submissions: Source,
        table: MessageTable,
        model_folder: Folder,
    ) -> Self:
        """Create a service that needs no broker, with file-based logs and checkpoints under ``root``."""
        logs = FileLog(root / "message_log"), FileLog(root / "score_log")
        return cls(submissions, table, *logs, model_folder, root / "progress")

    def ingest(self, trigger: Trigger) -> StreamingQuery:
        """Start only the ingestion stage."""
        return ingest_stream(
            self.submissions,
            self.table,
            self.message_log,
            self.progress / "ingest",
            trigger,
        )

    def score(self, trigger: Trigger) -> StreamingQuery:
        """Start only the scoring stage. It begins at the earliest offset, as ingestion may be ahead of it."""
        progress_folder = self.progress / "score"
        return score_stream(
            self.message_log,
            self.score_log,
            self.model_folder,
            progress_folder,
            "earliest",
            trigger,
        )

    def write_back(self, trigger: Trigger) -> StreamingQuery:
        """Start only the write-back stage."""
        return write_back_stream(
            self.score_log, self.table, self.progress / "write_back", trigger
        )

    def drain(self) -> None:
        """Run the stages sequentially until all available submissions are stored and scored."""
        for start_stage in (self.ingest, self.score, self.write_back):
            start_stage(AVAILABLE_NOW_TRIGGER).awaitTermination()
        self.table.compact(min_parts=self.compact_after)

    @contextmanager
    def running(
        self, trigger: Trigger = ONE_SECOND_TRIGGER
    ) -> Iterator[list[StreamingQuery]]:
        """Run all stages concurrently within a ``with`` block, yielding their queries in pipeline order."""
        with ExitStack() as stack:
            queries = []
            for start_stage in (self.ingest, self.score, self.write_back):
                queries.append(start_stage(trigger))
                stack.callback(queries[-1].stop)
            stop_event = threading.Event()
            compactor = threading.Thread(
                target=self._keep_compact, args=[stop_event], name="compaction"
            )
            compactor.start()
            stack.callback(compactor.join)
            stack.callback(stop_event.set)
            yield queries

    def _keep_compact(self, stop_event: threading.Event) -> None:
        delay = _POLL_INTERVAL_SECONDS
        while not stop_event.wait(delay):
            try:
                self.table.compact(min_parts=self.compact_after)
                delay = _POLL_INTERVAL_SECONDS
            except Exception:
                delay *= 2
                logger.exception(
                    "Compaction failed and left the table as it was; trying again in %.0f s",
                    delay,
                )
