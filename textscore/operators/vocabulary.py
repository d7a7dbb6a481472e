"""Vocabulary, inverse document frequency and TF-IDF features."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import top_k
from textscore.operators.term_lookup import explode_features, with_features
from textscore.operators.terms import Analyzer, term_totals

# Default vocabulary size and minimum document frequency.
VOCABULARY_SIZE = 5000
MIN_DOC_COUNT = 5


def fit_vocabulary(
    documents: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_COUNT
) -> DataFrame:
    """Select the ``size`` most frequent ``terms`` that occur in at least ``min_df`` documents.

    Returns ``term, term_index, total_count, doc_count``. Ties are broken by term, so unlike MLlib's
    ``CountVectorizer`` the result does not depend on partitioning.
    """
    return choose_vocabulary(term_totals(documents), size, min_df)


def choose_vocabulary(totals: DataFrame, size: int, min_df: int) -> DataFrame:
    """Select the vocabulary from precomputed term counts. See ``fit_vocabulary``."""
    top_terms = top_k(
        totals.filter(F.col("doc_count") >= min_df),
        [F.desc("total_count"), "term"],
        size,
    )
    return top_terms.select(
        "term", (F.col("rank_no") - 1).alias("term_index"), "total_count", "doc_count"
    )


def inverse_document_frequency(doc_count: Column, n_docs: Column | int) -> Column:
    """Compute the smoothed IDF, ``ln((n_docs + 1) / (doc_count + 1))``, as in MLlib."""
    return F.log((F.lit(n_docs) + 1) / (doc_count + 1))


def fit_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Add ``n_docs`` and ``idf``, reusing the vocabulary's document counts to avoid rescanning the corpus."""
    with_n_docs = vocabulary.withColumn("n_docs", F.lit(n_docs).cast("bigint"))
    return with_n_docs.withColumn(
        "idf", inverse_document_frequency(F.col("doc_count"), F.col("n_docs"))
    )


def tf_idf(
    df: DataFrame, vocabulary: pa.Table, analyzer: Analyzer, *keep_cols: str
) -> DataFrame:
    """Compute TF-IDF for ``letters`` without length normalization, as one row per text and matching vocabulary term."""
    counts = explode_features(
        with_features(df, vocabulary, analyzer, weighted=False), *keep_cols
    )
    terms = df.sparkSession.createDataFrame(
        vocabulary.select(["term", "term_index", "idf"])
    )
    return counts.join(
        broadcast_if_small(terms, vocabulary.num_rows), "term_index"
    ).select(
        *keep_cols,
        "term",
        "term_index",
        F.col("value").cast("bigint").alias("term_count"),
        (F.col("value") * F.col("idf")).alias("tf_idf"),
    )
