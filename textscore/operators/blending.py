"""Incremental model updates by parameter mixing (Mann et al., 2009).

A model is fitted on the new posts only and averaged with the existing one. Each model's weights for a term count in
proportion to the term's document frequency in that model. A term missing from the new posts therefore keeps its
margin contribution, and a new term takes its weights from the new posts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.operators.corpus import split_holdout
from textscore.operators.metrics import quality_per_model
from textscore.operators.model import Model, ModelClass, predict
from textscore.operators.training import TrainingConfig, fit_model
from textscore.operators.vocabulary import MIN_DOC_COUNT, inverse_document_frequency

# Candidate weights of a new post relative to an old one: higher suits vocabulary drift, lower suits a noisy batch.
BLEND_WEIGHTS = (4.0, 1.0, 0.25, 0.05)

# Under drift, most high-confidence predictions still match the labels. With swapped or random labels they do not.
CONFIDENCE_THRESHOLD = 0.8
MIN_AGREEMENT = 0.6


def try_update_model(
    old: Model, n_old: int, posts: DataFrame, config: TrainingConfig
) -> Model | None:
    """Return ``old`` updated with all prepared ``posts``, or None if they would not improve it.

    A batch that contradicts the high-confidence predictions of ``old`` is rejected early, since its holdout set would
    share the same label errors. Otherwise 20% is held out to tune the blend weight. The best blend is refitted on all
    posts only if it strictly outperforms ``old``.
    """
    confident = predict(posts, old).filter(F.col("score") >= CONFIDENCE_THRESHOLD)
    n_confident, n_agreeing = confident.agg(
        F.count("*"), F.count_if(F.col("predicted") == F.col("target"))
    ).first()
    if n_agreeing < MIN_AGREEMENT * n_confident:
        return None
    keyed = posts.withColumn(
        "split_key",
        F.when(F.col("id").isNull(), F.hash("text")).otherwise(F.hash("id")),
    )
    training, holdout = split_holdout(keyed, "split_key")
    candidate = fit_model(training, old.analyzer, config)
    n_training = training.count()
    blends = [
        blend_models(old, n_old, candidate, n_training, blend_weight)
        for blend_weight in BLEND_WEIGHTS
    ]
    baseline_f1, *blend_f1s = (
        quality.weighted_f1 or 0.0
        for quality in quality_per_model(holdout, [old, *blends])
    )
    if max(blend_f1s) <= baseline_f1:
        return None
    blend_weight = BLEND_WEIGHTS[blend_f1s.index(max(blend_f1s))]
    return blend_models(
        old, n_old, fit_model(posts, old.analyzer, config), posts.count(), blend_weight
    )


def blend_models(
    old: Model, n_old: int, new: Model, n_new: int, blend_weight: float = 1.0
) -> Model:
    """Average two models fitted on ``n_old`` and ``n_new`` posts, weighting each new post by ``blend_weight``.

    The result has the union of both vocabularies, with IDF recomputed over all posts. ``new`` may lack some labels.
    Probabilities are invariant to a constant shift of all margins, so it only updates the differences between the
    labels it has.
    """
    if not set(new.labels) <= set(old.labels):
        raise ValueError(
            f"Cannot blend a model of {new.labels} into one of {old.labels}."
        )

    def interpolate[T](
        old_values: dict[str, T], new_values: dict[str, T], share: T
    ) -> list[T]:
        offset = sum(
            old_values[label] - value for label, value in new_values.items()
        ) / len(new_values)
        deltas = {
            label: share * (value + offset - old_values[label])
            for label, value in new_values.items()
        }
        return [old_values[label] + deltas.get(label, 0.0) for label in old.labels]

    def get_margins(col_name: str, model: Model) -> dict[str, Column]:
        return {
            label: F.coalesce(F.col(col_name)[i], F.lit(0.0))
            for i, label in enumerate(model.labels)
        }

    stats = _term_stats(old, n_old).toDF("term", "n_old", "old")
    stats = stats.join(
        _term_stats(new, n_new).toDF("term", "n_new", "new"), "term", "full"
    ).fillna({"n_new": 0.0})
    # Smoothing: treat a term missing from the old model as seen in MIN_DOC_COUNT posts with zero weight.
    share = (
        blend_weight
        * F.col("n_new")
        / (blend_weight * F.col("n_new") + F.coalesce("n_old", F.lit(MIN_DOC_COUNT)))
    )
    idf = inverse_document_frequency(
        F.coalesce("n_old", F.lit(0.0)) + F.col("n_new"), n_old + n_new + 1
    )
    weights = [
        x / F.col("idf")
        for x in interpolate(
            get_margins("old", old), get_margins("new", new), F.col("share")
        )
    ]
    terms = stats.withColumns({"idf": idf, "share": share}).select(
        "term", "idf", F.array(*weights).alias("weights")
    )

    old_intercepts, new_intercepts = (
        {c.label: c.intercept for c in model.classes} for model in (old, new)
    )
    intercepts = interpolate(
        old_intercepts,
        new_intercepts,
        blend_weight * n_new / (n_old + blend_weight * n_new),
    )
    return Model(
        tuple(map(ModelClass, range(len(intercepts)), old.labels, intercepts)),
        terms,
        old.analyzer,
    )


def _term_stats(model: Model, n_posts: int) -> DataFrame:
    """Return each term's document count (derived from its IDF) and per-occurrence contribution to each margin."""
    doc_count = F.least(
        F.greatest((n_posts + 1) / F.exp("idf") - 1, F.lit(1.0)), F.lit(n_posts)
    )
    return model.terms.select(
        "term",
        doc_count,
        F.array(*[F.col("idf") * weight for weight in model.class_weights()]),
    )
