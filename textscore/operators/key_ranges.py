"""Key-range pruning for micro-batch lookups in a large table, avoiding a full scan or shuffle."""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.operators.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from textscore.operators.salting import HotKeys, sample_for_salting

MAX_RANGES = 8

# Keys are bucketed by sign and on a log scale, with 256 buckets per power of two: at most 2 * 64 * 256 in total.
_GROUPS_PER_DOUBLING = 256


@dataclass(frozen=True)
class BatchKeys:
    """The integer keys of a batch, with a few covering ranges and an upper bound on the key count.

    Append-only tables keep neighbouring keys in the same files, so Parquet statistics let a scan skip
    nearly all data outside the ranges.
    """

    keys: DataFrame
    column: str
    ranges: list[tuple[int, int]]
    n_rows: int

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> Self:
        """Summarise the non-null keys of a batch. The batch should be cached or materialized."""
        key = F.col(column)
        keys = batch.select(key)
        bucket_id = F.signum(key) * F.floor(
            F.log2(F.abs(key.cast("double")) + 1) * _GROUPS_PER_DOUBLING
        )
        bucket_stats = (
            keys.filter(key.isNotNull())
            .groupBy(bucket_id)
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.count("*").alias("n"),
            )
        )
        buckets = sorted(bucket_stats.select("low", "high", "n").collect())
        gaps = [(prev.high, curr.low) for prev, curr in pairwise(buckets)]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        bounds = (
            [
                buckets[0].low,
                *[bound for gap in widest_gaps for bound in gap],
                buckets[-1].high,
            ]
            if buckets
            else []
        )
        return cls(
            keys,
            column,
            list(zip(bounds[::2], bounds[1::2])),
            sum(bucket.n for bucket in buckets),
        )

    def in_ranges(self) -> Column:
        """Return a range predicate that covers all batch keys and that Spark pushes down to the scan."""
        return reduce(
            or_,
            [F.col(self.column).between(low, high) for low, high in self.ranges],
            F.lit(False),
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the batch."""
        return table.filter(self.in_ranges()).join(
            self.per_key(self.keys.distinct()), self.column, "left_semi"
        )

    def per_key(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with at most one row per batch key, if the batch is small enough."""
        return broadcast_if_small(df, self.n_rows)

    def hot(self) -> HotKeys:
        """Return the hot keys to salt when joining to a ``per_key`` side. A broadcast join needs no salting."""
        if self.n_rows <= MAX_BROADCAST_ROWS:
            return HotKeys(self.column)
        return HotKeys.among(sample_for_salting(self.keys, self.n_rows), self.column)
