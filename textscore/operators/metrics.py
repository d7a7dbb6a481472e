"""Classification metrics over ``target`` and ``predicted`` labels. Each starts with a partial aggregation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.functions.labels import NEGATIVE, POSITIVE, merge_labels
from textscore.operators.corpus import index_labels
from textscore.operators.frames import share_of_group, top_k_per_group
from textscore.operators.model import (
    Model,
    explode_classes,
    labels_by_version,
    predict,
    with_label_per_model,
)
from textscore.operators.terms import with_letters

METRIC_NAMES = ("precision", "recall", "f1")


class QualityMetrics(NamedTuple):
    """A model's evaluation metrics on ``n_rows`` posts."""

    n_rows: int = 0
    accuracy: float | None = None
    weighted_f1: float | None = None


def labeled_predictions(posts: DataFrame, model: Model) -> DataFrame:
    """Score the prepared posts whose target is one of the model's labels; other posts cannot be evaluated."""
    return predict(index_labels(posts, model.labels), model)


def _is_correct() -> Column:
    return F.col("target") == F.col("predicted")


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _pad_with_keys(df: DataFrame, **keys: Sequence) -> DataFrame:
    """Append one null-padded row per key, so that aggregations also report keys missing from the data."""
    return df.unionByName(
        df.sparkSession.createDataFrame(pa.table(keys)), allowMissingColumns=True
    )


def per_label_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``support``, ``n_predicted``, ``n_correct``, precision, recall and F1 per group and ``label``."""
    stack_expr = "stack(2, target, 1, 0, int(target = predicted), predicted, 0, 1, 0)"
    counts = (
        predictions.select(
            *group_cols,
            F.expr(stack_expr).alias("label", "support", "n_predicted", "n_correct")
        )
        .groupBy(*group_cols, "label")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("support", "n_predicted", "n_correct")
            ]
        )
    )

    def correct_ratio(denominator: Column) -> Column:
        return F.coalesce(F.try_divide("n_correct", denominator), F.lit(0.0))

    return counts.withColumns(
        {
            "precision": correct_ratio(F.col("n_predicted")),
            "recall": correct_ratio(F.col("support")),
            "f1": correct_ratio((F.col("support") + F.col("n_predicted")) / 2),
        }
    )


def accuracy() -> Column:
    """Aggregate ``per_label_metrics`` into the fraction of correct predictions."""
    return F.try_divide(F.sum("n_correct"), F.sum("support"))


def weighted_average(metric: str) -> Column:
    """Aggregate ``per_label_metrics`` into the support-weighted average of ``metric``."""
    return F.try_divide(F.sum(F.col(metric) * F.col("support")), F.sum("support"))


def weighted_f1() -> Column:
    """Aggregate ``per_label_metrics`` into support-weighted F1. A label that is never predicted has an F1 of 0."""
    return weighted_average("f1")


def _quality_aggregates() -> list[Column]:
    return [
        _sum_or_zero("support").alias("n_rows"),
        accuracy().alias("accuracy"),
        weighted_f1().alias("weighted_f1"),
    ]


def quality(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and ``weighted_f1`` per group or overall. Metrics are null for empty input."""
    return (
        per_label_metrics(predictions, *group_cols)
        .groupBy(*group_cols)
        .agg(*_quality_aggregates())
    )


def quality_and_net_sentiment(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``quality`` plus true and predicted net sentiment: (positive - negative) / total rows."""

    def net_sentiment(count_col: str) -> Column:
        sign = (
            F.when(F.col("label") == POSITIVE, 1)
            .when(F.col("label") == NEGATIVE, -1)
            .otherwise(0)
        )
        return F.sum(sign * F.col(count_col)) / F.sum("support")

    net_aggs = [
        net_sentiment("support").alias("true_net"),
        net_sentiment("n_predicted").alias("predicted_net"),
    ]
    return (
        per_label_metrics(predictions, *group_cols)
        .groupBy(*group_cols)
        .agg(*_quality_aggregates(), *net_aggs)
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per label, then ``accuracy``, ``macro avg`` and ``weighted avg``."""
    per_label = per_label_metrics(predictions)
    null_metric = F.lit(None).cast("double")
    summaries = {
        "accuracy": [null_metric, null_metric, accuracy()],
        "macro avg": [F.avg(metric) for metric in METRIC_NAMES],
        "weighted avg": [weighted_average(metric) for metric in METRIC_NAMES],
    }

    def build_row(
        kind: str, label: Column, values: Sequence[Column], support: Column
    ) -> Column:
        metrics = [value.alias(name) for value, name in zip(values, METRIC_NAMES)]
        return F.struct(
            F.lit(kind).alias("kind"),
            label.alias("label"),
            *metrics,
            support.alias("support")
        )

    class_rows = F.collect_list(
        build_row(
            "class",
            F.col("label"),
            [F.col(name) for name in METRIC_NAMES],
            F.col("support"),
        )
    )
    null_label = F.lit(None).cast("string")
    summary_rows = F.array(
        *[
            build_row(kind, null_label, values, F.sum("support"))
            for kind, values in summaries.items()
        ]
    )
    report = per_label.agg(
        F.concat(F.sort_array(class_rows), summary_rows).alias("lines")
    )
    return report.select(F.inline("lines")).filter(F.col("support").isNotNull())


def confusion_matrix(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``share_of_target`` for every ordered pair of ``labels``, including pairs with no rows."""
    pairs = _pad_with_keys(
        predictions.select("target", "predicted", F.lit(1).alias("occurs")),
        target=[label for label in labels for _ in labels],
        predicted=list(labels) * len(labels),
    )
    counts = pairs.groupBy("target", "predicted").agg(F.count("occurs").alias("n_rows"))
    return counts.withColumn("share_of_target", share_of_group("n_rows", "target"))


def confidence_reliability(predictions: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute accuracy per confidence bin, plus coverage and accuracy with each bin as the confidence threshold."""
    bin_no = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    bins = predictions.groupBy(bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.count_if(_is_correct()).alias("n_correct"),
    )
    cumulative_window = Window.orderBy(F.desc("bin_no"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_rows = F.sum("n_rows").over(cumulative_window)
    return bins.select(
        "bin_no",
        "n_rows",
        "mean_score",
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        (cumulative_rows / F.sum("n_rows").over(total_window)).alias(
            "coverage_from_here"
        ),
        (F.sum("n_correct").over(cumulative_window) / cumulative_rows).alias(
            "accuracy_from_here"
        ),
    )


def roc_auc_by_label(
    predictions: DataFrame, model: Model, decimals: int = 6
) -> DataFrame:
    """Compute one-vs-rest ROC AUC per label, with probabilities rounded to ``decimals`` places.

    Covers every pair of rows without a cross join: rows are counted per probability, and a running sum over
    at most ``10 ** decimals + 1`` values gives the number of negatives ranked below each.
    """
    class_scores = explode_classes(predictions, model, "target").select(
        "label",
        F.round("probability", decimals).alias("level"),
        (F.col("target") == F.col("label")).alias("is_own"),
    )
    histogram = (
        _pad_with_keys(class_scores, label=model.labels)
        .groupBy("label", "level")
        .agg(
            F.count_if("is_own").alias("own"),
            F.count_if(~F.col("is_own")).alias("other"),
        )
    )
    negatives_below = (
        F.sum("other").over(Window.partitionBy("label").orderBy("level"))
        - F.col("other") / 2
    )
    n_pairs = F.sum("own").cast("double") * F.sum("other")
    return (
        histogram.withColumn("wins", F.col("own") * negatives_below)
        .groupBy("label")
        .agg(
            F.sum("own").alias("n_own"),
            F.sum("other").alias("n_other"),
            F.try_divide(F.sum("wins"), n_pairs).alias("auc"),
        )
    )


def most_confident_errors(predictions: DataFrame, n_per_pair: int = 20) -> DataFrame:
    """Return the highest-confidence misclassifications for each pair of target and predicted label."""
    errors = predictions.filter(~_is_correct()).select(
        "target", "predicted", "id", "text", "score"
    )
    order_by = [F.round("score", 6).desc(), F.asc_nulls_last("id"), "text"]
    top_errors = top_k_per_group(errors, ["target", "predicted"], order_by, n_per_pair)
    return top_errors.select("target", "predicted", "rank_no", "id", "text", "score")


def quality_per_model(
    posts: DataFrame, models: Sequence[Model]
) -> list[QualityMetrics]:
    """Compute ``quality`` for each model in one pass over the same prepared or already cleaned posts."""
    cleaned = posts if "letters" in posts.columns else with_letters(posts)
    predictions = with_label_per_model(cleaned, models).select(
        "target", F.posexplode_outer("labels").alias("place", "predicted")
    )
    metrics_by_index = {
        i: QualityMetrics(*values)
        for i, *values in quality(predictions, "place").collect()
    }
    return [metrics_by_index.get(i, QualityMetrics()) for i in range(len(models))]


def compare_models(
    posts: DataFrame, models: Mapping[int, Model], current: int
) -> DataFrame:
    """Compare each model version with the ``current`` one, on posts whose target is a label of the current model.

    Predicted labels are merged as in the corpus, so a model that still predicts ``Irrelevant`` is evaluated fairly.
    """
    predictions = labels_by_version(
        index_labels(posts, models[current].labels), models, current, "target"
    ).withColumns(
        {
            "predicted": merge_labels(F.col("label")),
            "current": merge_labels(F.col("current_label")),
        }
    )
    current_correct = F.col("target") == F.col("current")
    return (
        _pad_with_keys(predictions, model_version=list(models))
        .groupBy("model_version")
        .agg(
            F.count("target").alias("n_rows"),
            F.avg(_is_correct().cast("int")).alias("accuracy"),
            F.count_if(F.col("predicted") != F.col("current")).alias("n_disagree"),
            F.count_if(_is_correct() & ~current_correct).alias("n_only_this"),
            F.count_if(~_is_correct() & current_correct).alias("n_only_current"),
        )
    )
