"""Helpers for deduplicating and filtering by id, and for joining on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import top_k_per_group

HOT_KEY_ROWS = 1000
MAX_HOT_KEYS = 100_000


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any existing one, so it cannot collide."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row whose JSON representation sorts last is kept, so the result does not depend on row order.
    Full rows are shuffled only if a scan of the id column finds duplicates.
    """
    valid_rows = df.filter(F.col(id_col).isNotNull())
    if (
        valid_rows.groupBy(F.col(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .count()
        == 0
    ):
        return valid_rows
    row_structs = valid_rows.select(
        F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    return top_k_per_group(row_structs, ["id"], [F.to_json("row").desc()], 1).select(
        "row.*"
    )


def select_texts_with_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings, and apply ``deduplicate_by_id``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return deduplicate_by_id(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")),
        "doc_id",
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``ids``, a materialized single-column table that is broadcast if small to avoid a shuffle."""
    (id_col,) = ids.columns
    temp_id_col = get_unused_column_name(df)
    return df.join(
        broadcast_if_small(ids.toDF(temp_id_col), ids.count()),
        F.col(id_col) == F.col(temp_id_col),
        "left_semi",
    )


def join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` with a materialized summary that has one row per key and the key's row count in ``n_rows``.

    Summary rows for the hottest keys are broadcast, so rows with those keys are not shuffled. Every shuffled key has
    at most ``HOT_KEY_ROWS`` rows or ``1 / MAX_HOT_KEYS`` of all rows.
    """
    hot_keys = summary.filter(F.col("n_rows") > HOT_KEY_ROWS)
    if hot_keys.isEmpty():
        return rows.join(summary, key)
    top_hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("n_rows"), key).limit(MAX_HOT_KEYS)
    )
    return rows.join(top_hot_keys, key).unionByName(
        rows.join(top_hot_keys, key, "left_anti").join(summary, key)
    )
