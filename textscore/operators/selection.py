"""Model selection with grid search and k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.operators.corpus import assign_fold, index_labels
from textscore.operators.frames import cached, run_concurrently, shared
from textscore.operators.metrics import QualityMetrics, quality_per_model
from textscore.operators.model import Model
from textscore.operators.terms import Analyzer, term_totals, with_letters
from textscore.operators.training import (
    DEFAULT_CONFIG,
    TrainingConfig,
    TrainingSet,
    fit_classifier,
    training_set,
)

VOCABULARY_SIZES = (1000, 5000)
REG_PARAMS = (0.001, 0.01, 0.1)


class Trial(NamedTuple):
    """A model fitted with one hyperparameter combination, and its validation metrics."""

    config: TrainingConfig
    model: Model
    n_terms: int
    quality: QualityMetrics


class FoldResult(NamedTuple):
    """Metrics on a held-out fold for the model fitted on the remaining folds."""

    fold: int
    n_train: int = 0
    n_terms: int = 0
    n_test: int = 0
    accuracy: float | None = None
    weighted_f1: float | None = None


def grid_search(
    train_df: DataFrame,
    validation_df: DataFrame,
    analyzer: Analyzer,
    vocabulary_sizes: Sequence[int] = VOCABULARY_SIZES,
    reg_params: Sequence[float] = REG_PARAMS,
    base_config: TrainingConfig = DEFAULT_CONFIG,
) -> list[Trial]:
    """Fit and evaluate a model for each combination of vocabulary size and regularization strength.

    Text normalization and term counting run once, and all models are evaluated in a single pass.
    """
    configs = [
        replace(base_config, vocabulary_size=size, strength=reg)
        for size in vocabulary_sizes
        for reg in reg_params
    ]
    with training_set(
        train_df, analyzer, replace(base_config, vocabulary_size=max(vocabulary_sizes))
    ) as data:
        datasets = [data.first_terms(config.vocabulary_size) for config in configs]
        models = run_concurrently(
            train_df.sparkSession,
            [partial(fit_classifier, *args) for args in zip(datasets, configs)],
        )
    metrics = quality_per_model(index_labels(validation_df, data.labels), models)
    return list(
        map(
            Trial,
            configs,
            models,
            [dataset.vocabulary.num_rows for dataset in datasets],
            metrics,
        )
    )


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest weighted F1, choosing the first on ties."""
    return max(trials, key=lambda trial: trial.quality.weighted_f1 or 0.0)


def cross_validate(
    posts: DataFrame,
    analyzer: Analyzer,
    n_folds: int = 5,
    config: TrainingConfig = DEFAULT_CONFIG,
) -> list[FoldResult]:
    """Cross-validate on prepared posts, fitting labels, vocabulary, IDF and weights on the training folds only.

    Texts are normalized once and terms are counted once per fold; each vocabulary sums its training folds' counts.
    """
    folds_df = with_letters(posts).select(
        assign_fold("id", n_folds).alias("fold"), "target", "letters"
    )
    with cached(folds_df) as cleaned, shared(
        term_totals(analyzer.with_terms(cleaned), "fold")
    ) as totals:
        jobs = [
            partial(_evaluate_fold, cleaned, totals, fold, analyzer, config)
            for fold in range(n_folds)
        ]
        return run_concurrently(posts.sparkSession, jobs)


def _evaluate_fold(
    cleaned: DataFrame,
    totals: DataFrame,
    fold: int,
    analyzer: Analyzer,
    config: TrainingConfig,
) -> FoldResult:
    is_train = F.col("fold") != fold
    if cleaned.filter(is_train).isEmpty():
        return FoldResult(fold)
    sums = [
        F.sum(col_name).alias(col_name) for col_name in ("total_count", "doc_count")
    ]
    data = TrainingSet.of(
        cleaned.filter(is_train),
        totals.filter(is_train).groupBy("term").agg(*sums),
        analyzer,
        config,
    )
    model = fit_classifier(data, config)
    (metrics,) = quality_per_model(
        index_labels(cleaned.filter(~is_train), model.labels), [model]
    )
    return FoldResult(fold, data.n_posts, data.vocabulary.num_rows, *metrics)
