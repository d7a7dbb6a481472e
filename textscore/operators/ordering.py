"""Skew-resistant row numbering, lag and as-of lookups.

A window sorts all rows of a key in one task. This module range-partitions rows at sampled boundaries into slices of
roughly equal size. Windows run per key and slice, and a summary of at most two rows per slice propagates counts and
minima across boundaries. Sampling only affects load balancing; results are exact for any choice of boundaries.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import parallelism, with_column_evaluated_once

ROWS_PER_SLICE = 2_000_000

# Caps the size of the sample, which is sorted in one task, and of the broadcast summaries.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16

_SLICE_COL = "slice_no"
_UNSLICED = -1
_ROW_BITS = 33
_MAX_TASKS_PER_CORE = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedRows:
    """Rows ordered within keys, where each key that spans a range boundary (one of ``cuts``) is split into slices.

    Create an instance with ``of``, chain transformations, then call ``to_frame`` for the result.
    """

    rows: DataFrame
    cut_rows: DataFrame
    cuts: Column
    n_cuts: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        carry: Sequence[str] = (),
    ) -> Self:
        """Split a DataFrame into slices. It is read several times, so it must be materialized.

        ``keys`` may be empty, but key values must not be null. ``order_by`` must be unique within a key. ``carry``
        lists extra columns for ``with_previous``. Boundaries are embedded in the plan as literals, so slice
        assignment is deterministic across task retries.
        """
        candidates = df.select(*keys, *order_by, *carry)
        boundaries = _sample_boundaries(candidates)
        sliced = _with_slice_no(df, [*keys, *order_by], boundaries)
        boundary_array = _boundaries_literal(boundaries, candidates.schema)
        slice_no = F.col(_SLICE_COL)
        is_split = _matches_key(F.get(boundary_array, slice_no), keys) | _matches_key(
            F.get(boundary_array, slice_no - 1), keys
        )
        rows = sliced.withColumn(
            _SLICE_COL, F.when(is_split, slice_no).otherwise(_UNSLICED)
        )
        return cls(
            rows,
            sliced.filter(is_split),
            boundary_array,
            len(boundaries),
            keys,
            order_by,
        )

    def join(self, lookup: DataFrame) -> Self:
        """Inner join with a lookup table that has one row per key, replicating that row to each slice of its key.

        This spreads a hot key across tasks, and subsequent windows reuse the join's partitioning.
        """
        adjacent_slices = F.explode(
            F.array(F.col("cut_no"), F.col("cut_no") + 1)
        ).alias(_SLICE_COL)
        slices = (
            lookup.sparkSession.range(0, 1, numPartitions=1)
            .select(F.posexplode(self.cuts).alias("cut_no", "cut"))
            .select(
                *[F.col("cut")[key].alias(key) for key in self.keys], adjacent_slices
            )
            .distinct()
        )
        replicated = lookup.join(
            self._two_per_cut(slices), list(self.keys), "left"
        ).fillna({_SLICE_COL: _UNSLICED})
        return replace(self, rows=self.rows.join(replicated, [*self.keys, _SLICE_COL]))

    def with_row_number(self, output_col: str) -> Self:
        """Add a 1-based row number within each key."""
        n_rows = F.col("n_rows")
        row_offset = (
            F.sum(n_rows).over(Window.partitionBy(*self.keys).orderBy(_SLICE_COL))
            - n_rows
        )
        return self._across_slices(
            output_col,
            within=F.row_number().over(self._slice().orderBy(*self.order)),
            summary=F.count("*").alias("n_rows"),
            carried=row_offset,
            combined=F.col(output_col) + F.coalesce("carried", F.lit(0)),
        )

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous_<column>``, lagged by one row per key. A slice's first row takes it from the boundary row."""
        asc_window = self._slice().orderBy(*self.order)
        boundary = F.get(self.cuts, F.col(_SLICE_COL) - 1)
        follows_boundary = (F.row_number().over(asc_window) == 1) & _matches_key(
            boundary, self.keys
        )
        lag_cols = {
            f"previous_{c}": F.when(follows_boundary, boundary[c]).otherwise(
                F.lag(c).over(asc_window)
            )
            for c in columns
        }
        return replace(self, rows=self.rows.withColumns(lag_cols))

    def with_least_ahead(self, output_col: str, value: Column) -> Self:
        """Add the minimum non-null ``value`` over the current and all following rows with the same key."""
        desc_window = (
            self._slice()
            .orderBy(*map(F.desc, self.order))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        later_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(_SLICE_COL))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._across_slices(
            output_col,
            within=F.min(value).over(desc_window),
            summary=F.min(value).alias("least"),
            carried=F.min("least").over(later_slices),
            combined=F.least(output_col, "carried"),
        )

    def to_frame(self) -> DataFrame:
        """Return the resulting DataFrame without the internal slice column."""
        return self.rows.drop(_SLICE_COL)

    def _two_per_cut(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, 2 * self.n_cuts + 1)

    def _slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COL)

    def _across_slices(
        self,
        output_col: str,
        within: Column,
        summary: Column,
        carried: Column,
        combined: Column,
    ) -> Self:
        """Combine the per-slice window result ``within`` with ``carried``, derived from other slices' ``summary``."""
        slice_key = [*self.keys, _SLICE_COL]
        carryover = (
            self.cut_rows.groupBy(slice_key)
            .agg(summary)
            .select(*slice_key, carried.alias("carried"))
        )
        joined = self.rows.withColumn(output_col, within).join(
            self._two_per_cut(carryover), slice_key, "left"
        )
        return replace(
            self, rows=joined.withColumn(output_col, combined).drop("carried")
        )


def _matches_key(boundary: Column, keys: Sequence[str]) -> Column:
    return reduce(and_, [boundary[key] == F.col(key) for key in keys], F.lit(True))


def _sample_boundaries(df: DataFrame) -> list[dict]:
    """Sample evenly spaced boundary rows, sorted by all columns, and return them as JSON values."""
    n_rows = df.count()
    n_slices = min(
        max(4 * parallelism(df.sparkSession), n_rows // ROWS_PER_SLICE), MAX_SLICES
    )
    sample = df.sample(min(1.0, n_slices * _SAMPLES_PER_SLICE / max(n_rows, 1)), seed=0)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*df.columns)))
    boundaries = F.filter(sorted_rows, lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0)
    return json.loads(
        sample.agg(F.to_json(boundaries, _JSON_TIMESTAMP_OPTIONS)).first()[0]
    )


def _boundaries_literal(boundaries: list[dict], schema: StructType) -> Column:
    return F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(schema), _JSON_TIMESTAMP_OPTIONS
    )


def _with_slice_no(
    df: DataFrame, columns: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Add the number of boundaries below each row, using a binary search with one projection per bit."""
    sort_key = F.struct(*columns)
    schema = df.select(*columns).schema
    df = df.withColumn("bits", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivot = F.get(
            _boundaries_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], schema),
            "bits",
        )
        df = df.withColumn(
            "bits", 2 * F.col("bits") + F.when(pivot < sort_key, 1).otherwise(0)
        )
    return with_column_evaluated_once(df, _SLICE_COL, F.col("bits")).drop("bits")


def with_range_no(
    df: DataFrame, column: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add the range index of an integer column: the number of ascending ``boundaries`` below its value."""
    return _with_slice_no(
        df, [column], [{column: boundary} for boundary in boundaries]
    ).withColumnRenamed(_SLICE_COL, output_col)


def assign_ids(df: DataFrame, order_by: Sequence[str], above: int = 0) -> DataFrame:
    """Add consecutive ``id`` values from ``above + 1`` to a materialized DataFrame. ``order_by`` must be unique."""
    return (
        SlicedRows.of(df, [], order_by)
        .with_row_number("id")
        .to_frame()
        .withColumn("id", F.col("id") + above)
    )


def max_id_stride(spark: SparkSession) -> int:
    """Return the maximum number of ids that ``with_unique_ids`` consumes per row."""
    return _MAX_TASKS_PER_CORE * parallelism(spark)


def with_unique_ids(df: DataFrame, output_col: str, above: int) -> DataFrame:
    """Add unique ids greater than ``above`` in one pass without a shuffle. Ids are unordered and may have gaps.

    Ids are interleaved across tasks: with at most n tasks, each uses every n-th id. ``monotonically_increasing_id``
    alone would consume 2**33 ids per task and batch, and overflow in a long-running stream. Materialize the result
    before reusing it.
    """
    stride = max_id_stride(df.sparkSession)
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return df.coalesce(stride).withColumn(
        output_col, row_in_partition * stride + F.spark_partition_id() + above + 1
    )
