"""Prediction, sentiment analysis and model drift queries over the stored messages."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import resolve_output_folder
from textscore.functions.labels import NEGATIVE
from textscore.functions.text import clean_text
from textscore.operators import drift, insights, sketches
from textscore.operators.corpus import prepare_posts
from textscore.operators.messages import filter_with_text, flatten_messages
from textscore.operators.model import explode_classes, predict
from textscore.operators.themes import ThemeConfig, find_themes
from textscore.sources.dataset import Dataset
from textscore.sources.mllib import export_pipeline
from textscore.sources.model_store import load_model, save_model

# Probabilities below this are reported as 0.
MIN_PROBABILITY = 1e-12


def _load_texts(data: Dataset) -> DataFrame:
    return filter_with_text(data.spread("stored_messages"))


def predict_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label and confidence score for each stored message that has text."""
    data = Dataset(spark, data_dir)
    return predict(_load_texts(data), data.model).select(
        "id", F.col("predicted").alias("sentiment"), "score"
    )


def class_probabilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload the model, then compute each message's margin and probability per class.

    All versions are saved to the same model folder, each overwriting the previous one.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    for version in data.models.values():
        save_model(version, folder)
    model = load_model(folder)
    probability = F.col("probability")
    class_scores = explode_classes(predict(_load_texts(data), model), model, "id")
    return class_scores.withColumn(
        "probability", F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)
    )


def export_portable_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current model as an MLlib pipeline, then reload it and score the stored messages."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir) / "pipeline"
    export_pipeline(data.model, folder)
    cleaned = _load_texts(data).select("id", clean_text("text").alias("cleaned_text"))
    scored = PipelineModel.load(folder.path).transform(cleaned)
    score = F.get(vector_to_array("probability"), F.col("prediction").cast("int"))
    return scored.select("id", "prediction", "predicted_label", score.alias("score"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each message's predicted label."""
    data = Dataset(spark, data_dir)
    return insights.explain_predictions(_load_texts(data), data.model)


def influential_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 terms by total contribution for each predicted label."""
    data = Dataset(spark, data_dir)
    return insights.influential_terms(_load_texts(data), data.model)


def sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment by hashtag and mentioned account."""
    data = Dataset(spark, data_dir)
    return insights.sentiment_by_tag(_load_texts(data), data.model)


def daily_sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume, scoring coverage and stored sentiment by day and source."""
    return insights.daily_sentiment_by_source(
        flatten_messages(Dataset(spark, data_dir).spread("stored_messages"))
    )


def daily_sentiment_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment by day and mentioned entity (a product or brand from the training posts)."""
    data = Dataset(spark, data_dir)
    return insights.sentiment_by_entity(
        _load_texts(data), data.table("training_posts"), data.model
    )


def label_shifts_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each older model version's predictions on the stored messages with the current model's."""
    data = Dataset(spark, data_dir)
    return insights.label_shifts(_load_texts(data), data.models, data.model.version)


def negative_message_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster messages predicted as negative into themes, with representative terms for each."""
    data = Dataset(spark, data_dir)
    return find_themes(_load_texts(data), data.model, NEGATIVE)


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feedback form messages predicted as negative into themes."""
    data = Dataset(spark, data_dir)
    return find_themes(
        filter_with_text(data.spread("feedback_messages")),
        data.model,
        NEGATIVE,
        ThemeConfig(n_themes=12),
    )


def cleaning_loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, the impact of each cleaning rule and the number of messages left with no terms."""
    data = Dataset(spark, data_dir)
    return drift.cleaning_loss(_load_texts(data), data.analyzer)


def vocabulary_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the model's vocabulary covers each day's terms."""
    data = Dataset(spark, data_dir)
    return drift.vocabulary_coverage(_load_texts(data), data.model)


def top_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 out-of-vocabulary terms by document frequency."""
    data = Dataset(spark, data_dir)
    return drift.top_unknown_terms(_load_texts(data), data.model)


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily term and predicted label drift from the training posts, to help decide when to retrain."""
    data = Dataset(spark, data_dir)
    return drift.daily_drift(
        _load_texts(data), prepare_posts(data.spread("training_posts")), data.model
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct term counts, to help size the vocabulary."""
    data = Dataset(spark, data_dir)
    return sketches.distinct_terms_by_day(_load_texts(data), data.analyzer)
