"""Keyed table that stores the current result of a streaming job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.folders import Folder
from textscore.sources.parts import PartTable

SNAPSHOT_INTERVAL_BATCHES = 50


class ResultTable:
    """A keyed merge-on-read table in which each batch writes only the changed rows.

    A full snapshot is written every ``snapshot_every`` batches, so readers open at most that many parts. Readers must
    use the same interval as the writer. A row that fails ``is_live`` is a tombstone: it deletes its key and is dropped
    from snapshots. The table supports a single writer job and is tied to that job's checkpoint folder.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key_columns: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
        is_live: Column | str = "true",
    ):
        self._parts = PartTable(folder, f"{schema}, revision bigint")
        self._keys = key_columns
        self._snapshot_every = snapshot_every
        self._is_live = is_live

    def has(self, revision: int) -> bool:
        """Return whether a revision has been written."""
        return self._parts.has(str(revision))

    def upsert(self, revision: int, df: DataFrame) -> None:
        """Upsert rows by key. Revisions must be increasing; replaying a revision is a no-op."""
        df = df.withColumn("revision", F.lit(revision).cast("bigint"))
        current_parts = self._current_parts()
        if len(current_parts) == self._snapshot_every:
            df = self._newest(self._parts.read(current_parts).unionByName(df)).filter(
                self._is_live
            )
        self._parts.append(str(revision), df)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        current_parts = self._current_parts()
        df = self._parts.read(current_parts)
        return (
            (self._newest(df) if len(current_parts) > 1 else df)
            .filter(self._is_live)
            .drop("revision")
        )

    def _current_parts(self) -> range:
        last_part = self._parts.last()
        return range(
            max(1, last_part - (last_part - 1) % self._snapshot_every), last_part + 1
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *[column for column in df.columns if column not in self._keys]
        )
        latest_df = df.groupBy(*self._keys).agg(
            F.max_by(values, "revision").alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*").select(*df.columns)
