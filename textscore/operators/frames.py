"""DataFrame utilities shared across operators."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids running a job on Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, so a payload would be parsed again for
    each condition. Filters on a generator's output cannot be pushed below it, and this one yields exactly one row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a large group does not end up in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, ranked from 1 in ``rank_no``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return ``count_col`` as a fraction of its group's total, for rows that are already aggregated."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def increment_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in ``increments``. Both inputs share a schema, and keys may be null."""
    sums = [
        F.sum(column).alias(column) for column in totals.columns if column not in keys
    ]
    combined = totals.unionByName(
        increments.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    return (
        combined.groupBy(*keys)
        .agg(*sums, F.max("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lineage is preserved, so a lost executor only costs recomputation."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def shared(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but materialize the cache eagerly so that concurrent jobs do not each compute it."""
    with cached(df):
        df.count()
        yield df


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
