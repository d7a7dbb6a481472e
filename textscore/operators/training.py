"""Model training: labels, vocabulary, IDF and logistic regression, all fitted on the training posts only."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.operators.corpus import fit_labels, index_labels
from textscore.operators.frames import cached
from textscore.operators.model import Model, ModelClass
from textscore.operators.term_lookup import with_features
from textscore.operators.terms import Analyzer, term_totals, with_letters
from textscore.operators.vocabulary import (
    MIN_DOC_COUNT,
    VOCABULARY_SIZE,
    choose_vocabulary,
    fit_idf,
)

# MLlib holds a dense gradient over all terms in every task.
MAX_VOCABULARY_SIZE = 1_000_000

# Each optimizer step is a Spark job, so scheduling overhead dominates for tasks with fewer non-zero features than this.
_MIN_VALUES_PER_TASK = 250_000


class EmptyVocabularyError(ValueError):
    """Raised when no term meets the minimum document frequency."""


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The defaults match the standard sentiment model.

    Attributes:
        vocabulary_size: maximum number of vocabulary terms.
        min_df: minimum number of posts in which a term must occur.
        max_iter: maximum number of optimizer iterations.
        strength: regularization strength, applied to standardized coefficients.
        l1_ratio: elastic net mixing parameter; 0 is pure L2 and 1 is pure L1.
    """

    vocabulary_size: int = VOCABULARY_SIZE
    min_df: int = MIN_DOC_COUNT
    max_iter: int = 20
    strength: float = 0.01
    l1_ratio: float = 0.0

    def __post_init__(self) -> None:
        if not 0 < self.vocabulary_size <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"vocabulary_size must lie between 1 and {MAX_VOCABULARY_SIZE:,}."
            )


DEFAULT_CONFIG = TrainingConfig()
SPARSE_CONFIG = TrainingConfig(max_iter=100, l1_ratio=0.5)


@dataclass(frozen=True)
class TrainingSet:
    """Normalized posts with their fitted labels and vocabulary, reusable across training runs."""

    posts: DataFrame
    n_posts: int
    labels: list[str]
    vocabulary: pa.Table
    analyzer: Analyzer

    @classmethod
    def of(
        cls,
        cleaned: DataFrame,
        totals: DataFrame,
        analyzer: Analyzer,
        config: TrainingConfig,
    ) -> Self:
        """Fit labels on cached ``target, letters`` rows, and the vocabulary on their ``term_totals``."""
        label_counts = fit_labels(cleaned)
        n_posts = sum(label_counts.values())
        vocabulary = fetch_vocabulary(totals, n_posts, config)
        if vocabulary.num_rows == 0:
            raise EmptyVocabularyError(
                f"No term occurs in at least {config.min_df} of the {n_posts:,} training posts; "
                "supply more posts or lower min_df."
            )
        return cls(cleaned, n_posts, list(label_counts), vocabulary, analyzer)

    def first_terms(self, size: int) -> Self:
        """Return a copy with the vocabulary truncated to its first ``size`` terms."""
        return replace(self, vocabulary=self.vocabulary.slice(0, size))

    def features(self) -> DataFrame:
        """Return the ``label_index`` and TF-IDF vector of each post."""
        features_df = with_features(
            index_labels(self.posts, self.labels), self.vocabulary, self.analyzer
        )
        return features_df.select("label_index", "features").coalesce(
            max_training_tasks(self.n_posts, self.vocabulary)
        )


def max_training_tasks(n_docs: int, vocabulary: pa.Table) -> int:
    """Return the maximum number of tasks an iterative fit can use before scheduling overhead dominates."""
    return (
        n_docs + int(vocabulary["doc_count"].to_numpy().sum())
    ) // _MIN_VALUES_PER_TASK + 1


def fetch_vocabulary(
    totals: DataFrame, n_docs: int, config: TrainingConfig
) -> pa.Table:
    """Collect up to ``config.vocabulary_size`` terms and their IDF to the driver, sorted by ``term_index``."""
    vocabulary = choose_vocabulary(totals, config.vocabulary_size, config.min_df)
    return (
        fit_idf(vocabulary, n_docs)
        .select("term", "term_index", "doc_count", "idf")
        .toArrow()
        .sort_by("term_index")
    )


@contextmanager
def training_set(
    posts: DataFrame, analyzer: Analyzer, config: TrainingConfig = DEFAULT_CONFIG
) -> Iterator[TrainingSet]:
    """Normalize prepared posts, cache them until the context exits, and fit labels and vocabulary on them."""
    with cached(with_letters(posts).select("target", "letters")) as cleaned:
        yield TrainingSet.of(
            cleaned, term_totals(analyzer.with_terms(cleaned)), analyzer, config
        )


def fit_classifier(data: TrainingSet, config: TrainingConfig = DEFAULT_CONFIG) -> Model:
    """Fit a logistic regression, multinomial if there are more than two labels. MLlib caches the features itself."""
    estimator = LogisticRegression(
        labelCol="label_index",
        maxIter=config.max_iter,
        regParam=config.strength,
        elasticNetParam=config.l1_ratio,
    )
    lr_model = estimator.fit(data.features()) if len(data.labels) > 1 else None
    return model_from_regression(
        data.posts.sparkSession, lr_model, data.labels, data.vocabulary, data.analyzer
    )


def model_from_regression(
    spark: SparkSession,
    lr_model: LogisticRegressionModel | None,
    labels: list[str],
    vocabulary: pa.Table,
    analyzer: Analyzer,
) -> Model:
    """Convert a fitted logistic regression to a ``Model``.

    For binary and single-label models, the first label's weights and intercept are zero.
    """
    n_labels = len(labels)
    n_terms = vocabulary.num_rows
    weights = np.zeros((n_labels, n_terms))
    intercepts = np.zeros(n_labels)
    if lr_model is not None:
        coefficients = lr_model.coefficientMatrix.toArray()
        weights[-len(coefficients) :] = coefficients
        intercepts[-len(coefficients) :] = lr_model.interceptVector.toArray()
    term_weights = pa.ListArray.from_arrays(
        np.arange(n_terms + 1, dtype=np.int32) * n_labels, weights.T.ravel()
    )
    terms = spark.createDataFrame(vocabulary.append_column("weights", term_weights))
    return Model(
        tuple(map(ModelClass, range(n_labels), labels, intercepts.tolist())),
        terms,
        analyzer,
    )


def fit_model(
    posts: DataFrame, analyzer: Analyzer, config: TrainingConfig = DEFAULT_CONFIG
) -> Model:
    """Train a model end to end on prepared posts. Its ``terms`` also include ``term_index`` and ``doc_count``."""
    with training_set(posts, analyzer, config) as data:
        return fit_classifier(data, config)


def weight_rows(model: Model) -> DataFrame:
    """Unpivot a newly fitted model to ``label, term_index, term, weight``; intercepts have index -1 and a null term."""
    label_weights = [
        F.struct(F.lit(label), weight)
        for label, weight in zip(model.labels, model.class_weights())
    ]
    weights = model.terms.select(
        "term_index", "term", F.inline(F.array(*label_weights)).alias("label", "weight")
    )
    intercepts = model.terms.sparkSession.createDataFrame(
        pa.table(
            {
                "label": model.labels,
                "weight": [model_class.intercept for model_class in model.classes],
            }
        )
    )
    combined_df = weights.unionByName(
        intercepts.withColumn("term_index", F.lit(-1)), allowMissingColumns=True
    )
    return combined_df.select("label", "term_index", "term", "weight")
