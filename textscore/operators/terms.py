"""Term extraction: tokenization, stop word removal and optional bigrams."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.text import normalize_letters, tokenize

# Stop words that negate the text that follows.
NEGATIONS = frozenset({"no", "nor", "not"})


def with_letters(df: DataFrame, text_col: Column | str = "text") -> DataFrame:
    """Add ``letters``, the normalized text that all term operators take as input."""
    return df.withColumn("letters", normalize_letters(text_col))


@dataclass(frozen=True)
class Analyzer:
    """Term extraction rules, saved with each model to prevent training-serving skew."""

    stop_words: frozenset[str]
    word_pairs: bool = False

    @classmethod
    def of(cls, stop_words: Iterable[str] | None = None) -> Self:
        """Create a unigram analyzer with the given stop words, defaulting to Spark's English list."""
        return cls(
            frozenset(
                StopWordsRemover.loadDefaultStopWords("english")
                if stop_words is None
                else stop_words
            )
        )

    def keeping_negations(self) -> Self:
        """Return a copy that keeps negations and adds bigrams, to distinguish "not good" from "good"."""
        return type(self)(self.stop_words - NEGATIONS, word_pairs=True)

    def is_term(self, token_col: str) -> Column:
        """Return a predicate that is true where ``token_col`` is not a stop word."""
        return F.expr(self._is_term_sql(token_col))

    def remove_stop_words(self, tokens_col: str) -> Column:
        """Remove stop words from an array column, preserving order and duplicates."""
        return F.expr(f"filter(`{tokens_col}`, token -> {self._is_term_sql('token')})")

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``terms``, the array of terms in ``letters``. Null text yields no terms."""
        df = df.withColumn("terms", tokenize("letters")).withColumn(
            "terms", self.remove_stop_words("terms")
        )
        if not self.word_pairs:
            return df
        next_terms = F.slice("terms", 2, F.size("terms"))
        bigrams = F.transform(
            next_terms,
            lambda next_term, i: F.concat_ws(" ", F.get("terms", i), next_term),
        )
        return df.withColumn("terms", F.concat("terms", bigrams))

    def analyze(self, df: DataFrame) -> DataFrame:
        """Add ``terms`` for the raw ``text`` column."""
        return self.with_terms(with_letters(df))

    def _is_term_sql(self, token_col: str) -> str:
        # Use a single SQL IN list because Column.isin calls the JVM once per word. Tokens contain only a-z, so other
        # stop words cannot match and nothing needs escaping.
        in_list = ", ".join(
            f"'{word}'"
            for word in sorted(self.stop_words)
            if re.fullmatch("[a-z]*", word)
        )
        return f"`{token_col}` NOT IN ({in_list})" if in_list else "true"


def explode_tokens(df: DataFrame, analyzer: Analyzer, *keep_cols: str) -> DataFrame:
    """Explode ``text`` into one row per token, with its position and an ``is_term`` flag."""
    tokens = df.select(
        *keep_cols,
        F.posexplode(tokenize(normalize_letters("text"))).alias("token_pos", "token"),
    )
    return tokens.withColumn("is_term", analyzer.is_term("token"))


def term_occurrences(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``terms`` into one row per ``term`` occurrence."""
    # With a plain explode, Spark infers a non-empty array filter that would normalize each text two more times.
    return df.select(*keep_cols, F.explode_outer("terms").alias("term")).filter(
        F.col("term").isNotNull()
    )


def term_totals(
    df: DataFrame, *group_cols: str, first_of: str | None = None
) -> DataFrame:
    """Compute occurrences (``total_count``) and document frequency (``doc_count``) per group and ``term``.

    Each row emits its distinct terms, identified by position, before its full term list, so a single partial
    aggregation yields both counts. ``first_of`` optionally names a column whose minimum is also returned.
    """
    keep_cols = [*group_cols, first_of] if first_of else group_cols
    exploded_df = (
        df.withColumn("distinct_terms", F.array_distinct("terms"))
        .withColumn("n_distinct", F.size("distinct_terms"))
        .select(
            *keep_cols,
            "n_distinct",
            F.posexplode(F.concat("distinct_terms", "terms")).alias("place", "term"),
        )
    )
    return exploded_df.groupBy(*group_cols, "term").agg(
        F.count_if(F.col("place") >= F.col("n_distinct")).alias("total_count"),
        F.count_if(F.col("place") < F.col("n_distinct")).alias("doc_count"),
        *([F.min(first_of).alias(first_of)] if first_of else []),
    )


def term_counts(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per input row and distinct ``term`` in ``terms``, with its ``term_count``.

    Run-length encodes each row's sorted array, so neither a row ID nor a shuffle is needed.
    """
    runs_df = (
        df.select(*keep_cols, F.sort_array("terms").alias("terms"))
        .withColumn(
            "ends",
            F.expr(
                "transform(terms, (term, i) -> if(term = get(terms, i + 1), -1, i))"
            ),
        )
        .withColumn("ends", F.array_remove("ends", -1))
    )
    run_lengths = "transform(ends, (last, run) -> struct(terms[last], bigint(last - coalesce(get(ends, run - 1), -1))))"
    return runs_df.select(
        *keep_cols, F.inline(F.expr(run_lengths)).alias("term", "term_count")
    )
