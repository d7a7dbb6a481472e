"""Jobs that train and deploy a model."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from textscore.folders import Folder
from textscore.operators.corpus import index_labels, prepare_posts
from textscore.operators.metrics import QualityMetrics, quality_per_model
from textscore.operators.model import Model
from textscore.operators.selection import Trial, best_trial, grid_search
from textscore.operators.terms import Analyzer
from textscore.operators.training import DEFAULT_CONFIG, TrainingConfig, fit_model
from textscore.sources.csv_corpus import read_quoted_csv
from textscore.sources.model_store import load_model, save_model

logger = logging.getLogger(__name__)


class ModelComparison(NamedTuple):
    """Metrics of the deployed model and a retrained candidate, evaluated on the same posts."""

    deployed: QualityMetrics
    candidate: QualityMetrics

    @property
    def promoted(self) -> bool:
        """Whether the candidate has a strictly higher weighted F1 and is therefore promoted."""
        return (self.candidate.weighted_f1 or 0.0) > (self.deployed.weighted_f1 or 0.0)


def train_pipeline(
    training: DataFrame,
    validation: DataFrame,
    analyzer: Analyzer,
    config: TrainingConfig = DEFAULT_CONFIG,
) -> tuple[Model, QualityMetrics]:
    """Fit on prepared training posts and evaluate on the prepared validation posts with labels seen in training."""
    model = fit_model(training, analyzer, config)
    (metrics,) = quality_per_model(index_labels(validation, model.labels), [model])
    logger.info("Validated on %d posts: accuracy %s, weighted F1 %s", *metrics)
    return model, metrics


def train_from_csv(
    training_path: str,
    validation_path: str,
    model_folder: Folder,
    analyzer: Analyzer,
    config: TrainingConfig = DEFAULT_CONFIG,
    read_csv: Callable[[SparkSession, str], DataFrame] = read_quoted_csv,
) -> QualityMetrics:
    """Train on one CSV corpus, evaluate on another, and save the model and metrics, overwriting the previous model."""
    spark = model_folder.spark
    training, validation = (
        prepare_posts(read_csv(spark, path))
        for path in (training_path, validation_path)
    )
    model, metrics = train_pipeline(training, validation, analyzer, config)
    save_model(model, model_folder, metrics._asdict())
    return metrics


def tune_and_save(
    training: DataFrame, validation: DataFrame, model_folder: Folder, analyzer: Analyzer
) -> list[Trial]:
    """Run the default grid search on prepared posts and save the best model with its hyperparameters and metrics."""
    trials = grid_search(training, validation, analyzer)
    best = best_trial(trials)
    save_model(best.model, model_folder, vars(best.config) | best.quality._asdict())
    return trials


def retrain_and_promote(
    training: DataFrame,
    validation: DataFrame,
    serving_folder: Folder,
    config: TrainingConfig = DEFAULT_CONFIG,
) -> ModelComparison:
    """Train a candidate and promote it only if its weighted F1 is higher than the deployed model's.

    The folder is written only in the final step, so a failed run leaves the deployed model in place.
    """
    deployed = load_model(serving_folder)
    candidate = fit_model(training, deployed.analyzer, config)
    comparison = ModelComparison(
        *quality_per_model(
            index_labels(validation, deployed.labels), [deployed, candidate]
        )
    )
    if comparison.promoted:
        save_model(candidate, serving_folder, comparison.candidate._asdict())
    logger.info(
        "%s; the candidate is %s",
        comparison,
        "promoted" if comparison.promoted else "dropped",
    )
    return comparison
