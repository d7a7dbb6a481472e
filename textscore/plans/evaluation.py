"""Evaluation of the current model on validation posts whose labels were seen in training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import resolve_output_folder
from textscore.operators import metrics
from textscore.operators.calibration import fit_temperature
from textscore.operators.corpus import prepare_posts
from textscore.operators.frames import create_small_df
from textscore.sources.dataset import Dataset
from textscore.sources.reports import write_classification_report


def _validation_predictions(data: Dataset) -> DataFrame:
    return metrics.labeled_predictions(
        prepare_posts(data.spread("validation_posts")), data.model
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, weighted F1 and the number of posts excluded because of unseen labels."""
    data = Dataset(spark, data_dir)
    unseen_df = prepare_posts(data.table("validation_posts")).filter(
        ~F.col("target").isin(data.model.labels)
    )
    n_unseen = unseen_df.agg(F.count("*")).scalar().alias("n_unseen")
    return metrics.quality(_validation_predictions(data)).select(
        "n_rows", n_unseen, "accuracy", "weighted_f1"
    )


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return per-label precision, recall, F1 and support with their averages, and write them to a text file."""
    return write_classification_report(
        _validation_predictions(Dataset(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts for each pair of true and predicted labels."""
    data = Dataset(spark, data_dir)
    return metrics.confusion_matrix(_validation_predictions(data), data.model.labels)


def metrics_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification metrics and predicted versus actual net sentiment per product or brand."""
    return metrics.quality_and_net_sentiment(
        _validation_predictions(Dataset(spark, data_dir)), "entity"
    )


def confidence_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confidence with accuracy and report coverage at each confidence threshold."""
    return metrics.confidence_reliability(
        _validation_predictions(Dataset(spark, data_dir))
    )


def roc_auc_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each label."""
    data = Dataset(spark, data_dir)
    return metrics.roc_auc_by_label(_validation_predictions(data), data.model)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version with the current one on the same validation posts."""
    data = Dataset(spark, data_dir)
    return metrics.compare_models(
        prepare_posts(data.spread("validation_posts")), data.models, data.model.version
    )


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most confident misclassifications per error type, which often reveal label noise or model weaknesses."""
    return metrics.most_confident_errors(
        _validation_predictions(Dataset(spark, data_dir))
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling, which preserves predicted labels; return the temperature and the loss before and after."""
    calibration = fit_temperature(_validation_predictions(Dataset(spark, data_dir)))
    return create_small_df(
        spark,
        [calibration],
        "n_rows bigint, temperature double, loss_before double, loss_after double",
    )
