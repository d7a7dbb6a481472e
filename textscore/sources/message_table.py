"""Parquet-backed message table."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textscore import schemas
from textscore.folders import Folder
from textscore.functions.times import epoch_seconds, is_within
from textscore.operators.key_ranges import BatchKeys
from textscore.operators.ordering import with_range_no
from textscore.operators.scores import apply_newer_scores
from textscore.sources.logs import FileSource
from textscore.sources.parts import PartTable, Series, Span, overlaps

# Audit column that lets a sender look up the id assigned to their message.
RECEIPT_SCHEMA = "request_id bigint"

ROWS_PER_RANGE = 4_000_000

_SCORE_POSITION_FIELD = f"score_position {schemas.LOG_POSITION}"


class PartCounts(NamedTuple):
    """The number of score parts and message parts in a table at a point in time."""

    scores: int = 0
    messages: int = 0


class IdRange(NamedTuple):
    """Metadata for a compacted message file, sorted by id. Id ranges within a snapshot do not overlap."""

    ids: Span
    seconds: Span
    n_rows: int
    snapshot: int
    name: str


class _TableManifest(NamedTuple):
    """The id ranges of the latest snapshot and the sequence numbers of the parts appended since."""

    ranges: Sequence[IdRange]
    scores: Sequence[int]
    messages: Sequence[int]


class MessageTable:
    """A merge-on-read table of messages and their scores, backed by two append-only tables.

    A score can update any row, so in-place Parquet updates would rewrite most files on every micro-batch. Instead,
    each batch appends only its own rows, and ``compact`` materializes the merge once for all later readers.
    Any number of jobs may append messages, record scores and compact concurrently.
    """

    def __init__(self, folder: Folder, rows_per_range: int = ROWS_PER_RANGE):
        self.messages = PartTable(
            folder / "messages",
            schemas.MESSAGES,
            {"id": F.col("id"), "seconds": _ingested_at_seconds()},
        )
        self.scores = PartTable(folder / "scores", schemas.SCORES, {"id": F.col("id")})
        self._spark = folder.spark
        self._snapshots = Series(folder / "snapshots", remembered_notes=2)
        self._claims = Series(folder / "id_claims", remembered_notes=1)
        self._rows_per_range = rows_per_range

    def claim_ids(self, n_ids: int) -> int:
        """Reserve the next ``n_ids`` ids after all stored or reserved ids, and return their exclusive lower bound.

        A failed writer leaves a gap in the ids but does not block other writers.
        """
        while True:
            last_claim = self._claims.last()
            max_id = max(
                self.messages.highest("id") or 0,
                self._claims.note(last_claim)["up_to"] if last_claim else 0,
            )
            with self._claims.folder.drafting() as staging:
                if self._claims.publish(
                    staging, last_claim + 1, {"up_to": max_id + n_ids}
                ):
                    return max_id

    def append_messages(self, part_name: str, df: DataFrame) -> None:
        """Append rows with reserved ids. Idempotent per ``part_name``. Extra columns are kept as audit columns."""
        self.messages.append(part_name, df)

    def fill(self, df: DataFrame) -> None:
        """Run the initial load of a new table. A second load raises, as it would duplicate ids or lose rows."""
        if self.messages.last():
            raise FileExistsError(
                f"{self.messages.folder.path} already holds messages; write to a new table."
            )
        self.append_messages("initial", df)

    def record_scores(self, part_name: str, scores: DataFrame) -> None:
        """Append scores for stored messages. Idempotent per ``part_name``. The latest log position takes precedence."""
        self.scores.append(part_name, scores)

    def extent(self) -> PartCounts:
        """Return the current part counts. Scores are counted first so that each score's message is also included."""
        return PartCounts(self.scores.last(), self.messages.last())

    def as_stored(self) -> FileSource:
        """Return a streaming source of the messages as originally appended, without later score updates."""
        return FileSource(self.messages.folder.create(), schemas.MESSAGES)

    def scan_messages(self, audit_columns: str = "") -> DataFrame:
        """Return all messages with their current ``processed_data`` and the requested audit columns."""
        return self._merged(self._contents(), audit_columns).drop("score_position")

    def stored_ids(self, ids: BatchKeys) -> DataFrame:
        """Return the batch ids that exist in the table. Reads only the id column of files with overlapping ranges."""
        return ids.rows_of(
            self._merged(self._around(ids)._replace(scores=())).select("id")
        )

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return the messages matching the ``id`` column, pruning files and parts that cannot contain them."""
        keys = BatchKeys.of(ids, "id")
        manifest = self._around(keys)
        df = self._merged(
            manifest._replace(ranges=_find_affected_ranges(manifest.ranges, keys.keys)),
            where=keys.in_ranges(),
        )
        return keys.rows_of(df).drop("score_position")

    def ingested_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the messages ingested in ``[start, end)``. Both bounds are naive UTC datetimes."""
        manifest = self._contents()
        time_ranges = [
            tuple(bound.replace(tzinfo=UTC).timestamp() // 1 for bound in (start, end))
        ]
        pruned_manifest = manifest._replace(
            ranges=[
                file for file in manifest.ranges if overlaps(file.seconds, time_ranges)
            ],
            messages=self.messages.reaching("seconds", time_ranges, manifest.messages),
        )
        return self._merged(
            pruned_manifest, where=is_within("ingested_at", start, end)
        ).drop("score_position")

    def newest(self, n_rows: int) -> DataFrame:
        """Return the ``n_rows`` messages with the highest ids, pruning the latest snapshot to its trailing files."""
        manifest = self._contents()
        ranges_desc = manifest.ranges[::-1]
        row_offsets = accumulate((file.n_rows for file in ranges_desc), initial=0)
        df = self._merged(
            manifest._replace(
                ranges=[file for file, n in zip(ranges_desc, row_offsets) if n < n_rows]
            )
        )
        return df.drop("score_position").orderBy(F.desc("id")).limit(n_rows)

    def compact(self, part_counts: PartCounts | None = None, min_parts: int = 1) -> int:
        """Compact the parts up to ``part_counts`` (default: all) into a snapshot and return the latest snapshot number.

        Does nothing if fewer than ``min_parts`` parts are pending. Only id ranges with new messages or scores are
        rewritten; the rest are reused from the previous snapshot. ``request_id`` is the only audit column retained.
        """
        last_snapshot = self._snapshots.last()
        part_counts = part_counts or self.extent()
        manifest = self._contents(last_snapshot, part_counts)
        if len(manifest.scores) + len(manifest.messages) < min_parts:
            return last_snapshot
        changed_ids = (
            self.scores.read(manifest.scores)
            .select("id")
            .union(self.messages.read(manifest.messages).select("id"))
        )
        affected_ranges = _find_affected_ranges(manifest.ranges, changed_ids)
        merged_df = _with_range_no(
            self._merged(manifest._replace(ranges=affected_ranges), RECEIPT_SCHEMA),
            manifest.ranges,
        )
        with self._snapshots.folder.drafting() as staging:
            sorted_df = merged_df.repartitionByRange("id").sortWithinPartitions(
                "range_no", "id"
            )
            sorted_df.write.option("maxRecordsPerFile", self._rows_per_range).parquet(
                staging.path, partitionBy="range_no"
            )
            ranges = sorted(
                {*manifest.ranges} - {*affected_ranges}
                | {*self._ranges_in(staging, last_snapshot + 1)}
            )
            compacted_counts = [
                max(parts.start, parts.stop) - 1
                for parts in (manifest.scores, manifest.messages)
            ]
            if self._snapshots.publish(
                staging,
                last_snapshot + 1,
                {"extent": compacted_counts, "ranges": ranges},
            ):
                return last_snapshot + 1
        return self.compact(part_counts, min_parts)

    def snapshot(self, snapshot_no: int) -> DataFrame:
        """Return the messages as of the given snapshot."""
        return self._merged(self._contents(snapshot_no, PartCounts())).drop(
            "score_position"
        )

    def _contents(
        self, snapshot_no: int | None = None, part_counts: PartCounts | None = None
    ) -> _TableManifest:
        snapshot_no = self._snapshots.last() if snapshot_no is None else snapshot_no
        metadata = (
            self._snapshots.note(snapshot_no)
            if snapshot_no
            else {"extent": PartCounts(), "ranges": []}
        )
        ranges = [
            IdRange(tuple(ids), tuple(seconds), *rest)
            for ids, seconds, *rest in metadata["ranges"]
        ]
        pending = (
            range(compacted + 1, last + 1)
            for compacted, last in zip(metadata["extent"], part_counts or self.extent())
        )
        return _TableManifest(ranges, *pending)

    def _around(self, ids: BatchKeys) -> _TableManifest:
        manifest = self._contents()
        return _TableManifest(
            [file for file in manifest.ranges if overlaps(file.ids, ids.ranges)],
            self.scores.reaching("id", ids.ranges, manifest.scores),
            self.messages.reaching("id", ids.ranges, manifest.messages),
        )

    def _merged(
        self,
        manifest: _TableManifest,
        audit_columns: str = "",
        where: Column | str = "true",
    ) -> DataFrame:
        df = self.messages.read(
            manifest.messages,
            ", ".join(filter(None, [audit_columns, _SCORE_POSITION_FIELD])),
        )
        if manifest.ranges:
            paths = [
                f"{self._snapshots.path(file.snapshot)}/{file.name}"
                for file in manifest.ranges
            ]
            df = df.union(self._read(df.schema, paths))
        df = df.filter(where)
        return (
            apply_newer_scores(df, self.scores.read(manifest.scores))
            if manifest.scores
            else df
        )

    def _ranges_in(self, staging: Folder, snapshot_no: int) -> Iterable[IdRange]:
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        bounds = [
            F.array(F.min(column), F.max(column))
            for column in (F.col("id"), _ingested_at_seconds())
        ]
        file_stats = (
            self._read(schemas.MESSAGES, [staging.path])
            .groupBy(relative_path)
            .agg(*bounds, F.count("*"))
            .collect()
        )
        return (
            IdRange(tuple(ids), tuple(seconds), n_rows, snapshot_no, name)
            for name, ids, seconds, n_rows in file_stats
        )

    def _read(self, schema: StructType | str, paths: Sequence[str]) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )


def _ingested_at_seconds() -> Column:
    return epoch_seconds(F.col("ingested_at"))


def _with_range_no(df: DataFrame, ranges: Sequence[IdRange]) -> DataFrame:
    """Add ``range_no``. Ids between two ranges map to the upper one, and ids above all ranges map to the last."""
    return with_range_no(df, "id", [file.ids[1] for file in ranges[:-1]], "range_no")


def _find_affected_ranges(ranges: Sequence[IdRange], ids: DataFrame) -> list[IdRange]:
    range_numbers = (
        _with_range_no(ids, ranges).select("range_no").distinct().collect()
        if ranges
        else []
    )
    return [ranges[range_no] for (range_no,) in sorted(range_numbers)]
