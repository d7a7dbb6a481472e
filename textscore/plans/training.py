"""Model training, tuning and promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import resolve_output_folder
from textscore.jobs import training as jobs
from textscore.operators.corpus import split_holdout, prepare_posts
from textscore.operators.frames import create_small_df
from textscore.operators.metrics import labeled_predictions
from textscore.operators.model import predict
from textscore.operators.selection import best_trial, cross_validate
from textscore.operators.term_lookup import n_features, with_features
from textscore.operators.training import SPARSE_CONFIG, fit_model, weight_rows
from textscore.sources.dataset import Dataset
from textscore.sources.model_store import save_model
from textscore.sources.reports import write_classification_report

_METRICS_SCHEMA = "accuracy double, weighted_f1 double"


def _load_training_posts(data: Dataset) -> DataFrame:
    return prepare_posts(data.spread("training_posts"))


def _load_validation_posts(data: Dataset) -> DataFrame:
    return prepare_posts(data.spread("validation_posts"))


def fit_classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default L2-regularized model and return its weights and intercepts for inspection or external serving."""
    data = Dataset(spark, data_dir)
    return weight_rows(fit_model(_load_training_posts(data), data.analyzer))


def fit_sparse_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with an elastic net (L1 and L2) penalty and return its weights, most of which are exactly 0."""
    data = Dataset(spark, data_dir)
    return weight_rows(
        fit_model(_load_training_posts(data), data.analyzer, SPARSE_CONFIG)
    )


def train_polarity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the binary polarity corpus, predict on the holdout set, and write the classification report."""
    data = Dataset(spark, data_dir)
    train_df, holdout_df = split_holdout(
        prepare_posts(data.spread("polarity_posts"), label_col="polarity", folds={}),
        "id",
    )
    predictions = predict(holdout_df, fit_model(train_df, data.analyzer))
    write_classification_report(predictions, resolve_output_folder(spark, out_dir))
    return predictions.select(
        "id",
        "text",
        "polarity",
        F.col("predicted").cast("int").alias("predicted"),
        "score",
    )


def classify_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on full documents and return its predictions for a 20% holdout set."""
    data = Dataset(spark, data_dir)
    documents = prepare_posts(
        data.spread("documents"), text_col="text", label_col="lang", folds={}
    )
    train_df, holdout_df = split_holdout(documents, "doc_id")
    predictions = labeled_predictions(holdout_df, fit_model(train_df, data.analyzer))
    return predictions.select("doc_id", "lang", "predicted", "score")


def train_with_negations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with negations and bigrams to distinguish "not good" from "good", and return validation predictions."""
    data = Dataset(spark, data_dir)
    model = fit_model(_load_training_posts(data), data.analyzer.keeping_negations())
    vocabulary = model.terms.select("term", "idf").toArrow()
    predictions = with_features(
        labeled_predictions(_load_validation_posts(data), model),
        vocabulary,
        model.analyzer,
    )
    return predictions.select(
        "id", "text", "target", n_features().alias("n_features"), "predicted", "score"
    )


def tune_hyperparameters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid search two vocabulary sizes and three L2 strengths, save the best model, and return validation metrics."""
    data = Dataset(spark, data_dir)
    trials = jobs.tune_and_save(
        _load_training_posts(data),
        _load_validation_posts(data),
        resolve_output_folder(spark, out_dir),
        data.analyzer,
    )
    best = best_trial(trials)
    rows = [
        (
            trial_no,
            trial.config.vocabulary_size,
            trial.config.strength,
            trial.n_terms,
            *trial.quality,
            trial is best,
        )
        for trial_no, trial in enumerate(trials, start=1)
    ]
    config_schema = (
        "setting_no int, vocabulary_limit int, l2_strength double, n_terms int"
    )
    return create_small_df(
        spark,
        rows,
        f"{config_schema}, n_rows bigint, {_METRICS_SCHEMA}, is_best boolean",
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics from grouped five-fold cross-validation, with all paraphrases of a post in one fold."""
    data = Dataset(spark, data_dir)
    fold_metrics = cross_validate(_load_training_posts(data), data.analyzer)
    return create_small_df(
        spark,
        fold_metrics,
        f"fold int, n_train bigint, n_terms int, n_test bigint, {_METRICS_SCHEMA}",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deploy the current model, train a candidate, and promote the candidate if it performs better."""
    data = Dataset(spark, data_dir)
    serving_folder = resolve_output_folder(spark, out_dir)
    save_model(data.model, serving_folder)
    result = jobs.retrain_and_promote(
        _load_training_posts(data), _load_validation_posts(data), serving_folder
    )
    rows = [
        ("deployed", *result.deployed, not result.promoted),
        ("candidate", *result.candidate, result.promoted),
    ]
    return create_small_df(
        spark,
        rows,
        f"model_role string, n_rows bigint, {_METRICS_SCHEMA}, is_active boolean",
    )
