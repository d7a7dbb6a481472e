"""Preprocessing of labelled posts, shared by training and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.functions.labels import LABEL_MAPPING, encode_label, merge_labels
from textscore.operators.bounded import broadcast_if_small, collect_bounded

MAX_LABELS = 10_000


def standardize_columns(
    df: DataFrame, text_col: str, label_col: str | None = None
) -> DataFrame:
    """Add the columns that models expect: ``text`` and, if ``label_col`` is given, a string ``target``."""
    columns = {"text": F.col(text_col)}
    if label_col is not None:
        columns["target"] = F.col(label_col).cast("string")
    return df.withColumns(columns)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows whose text or target is null or empty. CSV does not distinguish the two."""
    return df.filter((F.col("text") != "") & (F.col("target") != ""))


def prepare_posts(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "sentiment",
    folds: Mapping[str, str] = LABEL_MAPPING,
) -> DataFrame:
    """Add ``text`` and ``target``, drop incomplete rows and remap labels using ``folds``. Duplicates are kept."""
    complete = drop_incomplete(standardize_columns(df, text_col, label_col))
    return complete.withColumn("target", merge_labels(F.col("target"), folds))


def assign_fold(post_id: Column | str, n_folds: int) -> Column:
    """Assign a cross-validation fold by id alone, so that variants of one post never leak across a split."""
    return F.coalesce(F.pmod(post_id, F.lit(n_folds)), F.lit(0)).cast("int")


def split_holdout(
    posts: DataFrame, id_col: str, n_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split a corpus that has no validation file into training and holdout sets. Every row is in exactly one."""
    is_holdout = F.pmod(id_col, F.lit(n_folds)).eqNullSafe(0)
    return posts.filter(~is_holdout), posts.filter(is_holdout)


def _label_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy(F.col("target").alias("label")).agg(
        F.count("*").alias("n_rows")
    )


def fit_label_index(posts: DataFrame) -> DataFrame:
    """Index labels from 0 by descending frequency, then alphabetically. Return ``label, label_index, n_rows``."""
    label_index = F.row_number().over(Window.orderBy(F.desc("n_rows"), "label")) - 1
    return _label_counts(posts).select(
        "label", label_index.alias("label_index"), "n_rows"
    )


def fit_labels(posts: DataFrame) -> dict[str, int]:
    """Return the number of posts per label, in the same order as ``fit_label_index``."""
    rows = collect_bounded(_label_counts(posts), MAX_LABELS, "different labels")
    return {
        row.label: row.n_rows
        for row in sorted(rows, key=lambda row: (-row.n_rows, row.label))
    }


def index_labels(posts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``label_index``, the target's position in ``labels``, and drop posts with an unknown target."""
    valid_posts = posts.filter(F.col("target").isin(*labels))
    return valid_posts.withColumn("label_index", encode_label(F.col("target"), labels))


def join_label_index(posts: DataFrame, index: DataFrame) -> DataFrame:
    """Like ``index_labels``, but join against a stored ``fit_label_index`` table of any size.

    Also add ``decoded_label``, the index mapped back to its label.
    """
    lookup = broadcast_if_small(index.select("label", "label_index"), index.count())
    indexed = posts.join(lookup.toDF("target", "label_index"), "target")
    return indexed.join(lookup.toDF("decoded_label", "label_index"), "label_index")
