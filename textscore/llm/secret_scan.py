"""Credential detection and redaction: regexes find candidates, and a random forest filters out false positives.

The forest is fitted with MLlib and then compiled to a single SQL expression, so scanning uses only built-in functions
and redaction needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.llm.rows import deduplicate_by_id
from textscore.llm.secret_features import (
    CANDIDATE_PATTERN,
    PREFIX_PATTERN,
    features,
    classify_candidate,
)
from textscore.operators.frames import cached, with_column_evaluated_once

REDACTED = "[REDACTED]"

_CONTEXT_CHARS = 48
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class ForestConfig:
    """Random forest settings. Training uses at most ``max_rows`` labelled findings, sampled by hash."""

    max_rows: int = 100_000
    n_trees: int = 25
    depth: int = 9


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary and a SQL expression for the fraction of trees classifying feature array ``x`` as a secret."""

    dictionary: tuple[str, ...]
    votes_sql: str


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    config: ForestConfig = ForestConfig(),
) -> SecretModel:
    """Fit a secret classifier on labelled findings, such as reviewed ``find_secrets`` output.

    Expects the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``. Rows with a null value or label
    are ignored. If no negative examples remain, the model classifies every candidate as a secret.
    """
    columns = [F.col(name) for name in ("value", "before", "after", "path")]
    sample_df = (
        findings.dropna(subset=["value", "is_secret"])
        .orderBy(F.xxhash64(*columns))
        .limit(config.max_rows)
    )
    feature_vector = array_to_vector(features(*columns, dictionary)).alias("features")
    with cached(
        sample_df.select(
            feature_vector, F.col("is_secret").cast("double").alias("label")
        )
    ) as train_df:
        if train_df.filter("label = 0").isEmpty():
            return SecretModel(tuple(dictionary), "1D")
        forest = RandomForestClassifier(
            numTrees=config.n_trees,
            maxDepth=config.depth,
            minInstancesPerNode=3,
            seed=0,
        )
        trees = forest.fit(train_df).trees
    votes = [
        _tree_to_sql(map(str.strip, tree.toDebugString.splitlines()[1:]))
        for tree in trees
    ]
    return SecretModel(tuple(dictionary), f"({' + '.join(votes)}) / {len(votes)}")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string, which lists nodes in preorder, to nested SQL ``IF`` calls."""
    line = next(line for line in lines if not line.startswith("Else"))
    if split := _TREE_SPLIT_PATTERN.match(line):
        return f"IF(x[{split[1]}] <= {split[2]}D, {_tree_to_sql(lines)}, {_tree_to_sql(lines)})"
    return f"{line.removeprefix('Predict: ')}D"


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per candidate, with the model's ``score`` and an ``is_secret`` flag (``score >= threshold``).

    Also returns ``doc_id``, ``start`` (the value's zero-based offset in code points), ``length``, ``kind`` and the
    model inputs ``value``, ``before``, ``after`` and ``path``. Texts are never truncated. A null or empty text has no
    candidates, and a null path is treated as an ordinary path. Rows with a null id are dropped, documents are
    deduplicated by id, and other columns are ignored. Empty input gives an empty result.
    """
    deduplicated_df = deduplicate_by_id(
        docs.select(F.col(id_col).alias("doc_id"), *_input_columns(text_col, path_col)),
        "doc_id",
    )
    entries = F.posexplode(F.arrays_zip("candidates", "scores")).alias("place", "entry")
    candidates_df = _with_scores(deduplicated_df, model).select(
        "doc_id", "path", entries
    )
    candidates_df = candidates_df.select(
        "doc_id",
        "path",
        "place",
        "entry.candidates.*",
        F.col("entry.scores").alias("score"),
    )
    length = F.length("value").cast("long")
    end = F.sum(F.col("n_skipped") + length).over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    return candidates_df.select(
        "doc_id",
        (end - length).alias("start"),
        length.alias("length"),
        classify_candidate(F.col("value"), F.col("lead")).alias("kind"),
        *("value", "before", "after", "path", "score"),
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Replace each value that ``find_secrets`` would flag as a secret with ``[REDACTED]``, leaving the rest unchanged.

    All rows and columns are preserved, regardless of their contents or names. A null text stays null.
    """
    scored_df = _with_scores(
        docs.select(F.struct("*").alias("row"), *_input_columns(text_col, path_col)),
        model,
    )

    def redact_if_secret(candidate: Column, score: Column) -> Column:
        return F.concat(
            candidate.lead,
            F.when(score >= threshold, REDACTED).otherwise(candidate.value),
        )

    segments = F.zip_with(
        "gaps",
        F.zip_with("candidates", "scores", redact_if_secret),
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    text = F.when(F.size("matches") > 0, F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    return scored_df.select(
        F.col("row").withField(f"`{text_col}`", text).alias("row")
    ).select("row.*")


def _input_columns(text_col: str, path_col: str) -> list[Column]:
    return [
        F.col(text_col).cast("string").alias("text"),
        F.col(path_col).cast("string").alias("path"),
    ]


def _with_scores(df: DataFrame, model: SecretModel) -> DataFrame:
    """Add the array columns ``matches``, ``gaps`` (the text around the matches), ``candidates`` and ``scores``."""

    def build_candidate(match: Column, index: Column) -> Column:
        prefix = F.regexp_extract(match, PREFIX_PATTERN, 0)
        gap = F.get("gaps", index)
        return F.struct(
            prefix.alias("lead"),
            F.substr(match, F.length(prefix) + 1).alias("value"),
            (F.length(gap) + F.length(prefix)).alias("n_skipped"),
            F.concat(F.substring(gap, -_CONTEXT_CHARS, _CONTEXT_CHARS), prefix).alias(
                "before"
            ),
            F.substring(F.get("gaps", index + 1), 1, _CONTEXT_CHARS).alias("after"),
        )

    def extract_features(candidate: Column) -> Column:
        return features(
            candidate.value,
            candidate.before,
            candidate.after,
            F.col("path"),
            model.dictionary,
        )

    df = with_column_evaluated_once(
        df, "matches", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    df = with_column_evaluated_once(
        df, "gaps", F.when(F.size("matches") > 0, F.split("text", CANDIDATE_PATTERN))
    )
    df = with_column_evaluated_once(
        df, "candidates", F.transform("matches", build_candidate)
    )
    df = df.withColumn("described", F.transform("candidates", extract_features))
    return with_column_evaluated_once(
        df, "scores", F.expr(f"transform(described, x -> {model.votes_sql})")
    )
