"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

import ctypes
import io
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from textscore.folders import create_scratch_folder
from textscore.llm.rows import get_unused_column_name

SLICE_BYTES = 2**21
SLICE_ROWS = 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already submitted with the job as an archive."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = create_scratch_folder(spark)
        name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.publish_bytes(name, archive.getvalue())
        spark.sparkContext.addPyFile((folder / name).path)
        _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the user has already configured a byte limit.

    Spark's default is tuned for short rows. A batch of documents can reach tens of megabytes, and each task holds
    several copies of it off-heap, where Spark neither tracks nor spills them.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` of text each. A longer text is never split."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES // SLICE_ROWS
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def with_text_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Mapping[str, Iterable]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to arrays of texts, with nulls replaced by empty strings.

    Only the text column leaves the JVM, and there is no shuffle. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_slice(texts: pa.Array) -> pa.Array:
        columns = compute(texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                compute_slice(texts[row_slice]) for row_slice in iter_slices(texts)
            ]
            yield pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()
        release_unused_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    result_col = get_unused_column_name(df)
    result_df = df.withColumn(
        result_col, compute_udf.asNondeterministic()(F.col(text_col).cast("string"))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, making this library available on the executors first."""
    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_unused_memory()

    return df.mapInArrow(transform_partition, schema)


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain each allocator's peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples, converting at most ``SLICE_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, SLICE_ROWS).columns
                )
            )
