"""Test the Arrow batch and slice size limits that bound per-task memory usage."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textscore.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    limit_arrow_batch_size,
    map_batches,
    iter_slices,
)


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [batch.num_rows], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(1000, 3000, 1, 1).select(
        F.repeat(F.col("id").cast("string"), 2500).alias("text")
    )
    n_rows, n_bytes = zip(
        *map_batches(
            texts_df, get_batch_sizes, "n_rows bigint, n_bytes bigint"
        ).collect()
    )
    assert sum(n_rows) == 2000 and max(n_bytes) < 1.1 * SLICE_BYTES


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1g")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1g"


@pytest.mark.parametrize(
    "sizes",
    [[], [0] * 3000, [3 * SLICE_BYTES, 1, 3 * SLICE_BYTES], [SLICE_BYTES // 3] * 10],
)
def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_row(sizes):
    chunks = [
        sizes[row_slice]
        for row_slice in iter_slices(
            pa.array(["x" * size or None for size in sizes], pa.string())
        )
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(
        0 < len(chunk) <= SLICE_ROWS and sum(chunk[:-1]) < SLICE_BYTES
        for chunk in chunks
    )
