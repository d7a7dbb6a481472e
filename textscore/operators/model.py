"""Linear text classifier with batch and streaming inference."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.labels import decode_labels
from textscore.functions.probability import best_class, confidence, probability
from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import with_column_evaluated_once
from textscore.operators.term_lookup import TermVectors
from textscore.operators.terms import Analyzer, with_letters


class ModelClass(NamedTuple):
    """One class of a model. ``class_index`` indexes into each term's weights."""

    class_index: int
    label: str
    intercept: float


@dataclass(frozen=True, eq=False)
class Model:
    """A classifier over TF-IDF features.

    A class's margin is its intercept plus the sum of ``idf * weight`` over all term occurrences.

    Attributes:
        classes: the classes, sorted by ascending ``class_index``.
        terms: a DataFrame of ``term, idf, weights``.
        analyzer: tokenizes texts into terms.
        version: the deployed model version, if any.
    """

    classes: tuple[ModelClass, ...]
    terms: DataFrame
    analyzer: Analyzer
    version: int | None = None

    @property
    def labels(self) -> list[str]:
        """The label of each class."""
        return [model_class.label for model_class in self.classes]

    def class_weights(self) -> list[Column]:
        """Return one weight column per class for ``terms``. Missing weights default to 0."""
        return [
            F.coalesce(F.get("weights", model_class.class_index), F.lit(0.0))
            for model_class in self.classes
        ]

    @cached_property
    def evidence(self) -> TermVectors:
        """Each term's per-occurrence contribution to the class margins. Loaded on first access and cached."""
        vector = F.array(*[F.col("idf") * weight for weight in self.class_weights()])
        return TermVectors(
            self.terms.select("term", vector.alias("vector")),
            len(self.classes),
            self.analyzer,
        )

    def preloaded(self) -> Self:
        """Eagerly load the terms and return the model, so that a corrupt model fails the job at startup."""
        _ = self.evidence
        return self

    def joinable_terms(self) -> DataFrame:
        """Return ``term, idf, weights`` with one weight per class, and a broadcast hint if small enough."""
        terms = self.terms.select(
            "term", "idf", F.array(*self.class_weights()).alias("weights")
        )
        return broadcast_if_small(terms, self.evidence.n_terms)


def with_margins(df: DataFrame, model: Model, output_col: str = "margins") -> DataFrame:
    """Add the array of class margins for the ``letters`` column."""
    summed = model.evidence.with_sums(df, output_col)
    margins = [
        F.col(output_col)[i] + model_class.intercept
        for i, model_class in enumerate(model.classes)
    ]
    return summed.withColumn(output_col, F.array(*margins))


def predict(df: DataFrame, model: Model, text: Column | str = "text") -> DataFrame:
    """Classify raw texts in a batch or streaming DataFrame without a shuffle.

    Adds ``predicted`` (the label), ``score`` (its probability), ``best_class`` (its index in the model's
    classes), ``margins`` and ``letters``. Null texts and texts without known terms are scored on the intercepts alone.
    A model too large to broadcast falls back to a join, which streaming jobs must run per micro-batch, as all here do.
    """
    margins = F.col("margins")
    scored = with_column_evaluated_once(
        with_margins(with_letters(df, text), model), "margins", margins
    )
    scored = scored.withColumns(
        {"best_class": best_class(margins), "score": confidence(margins)}
    )
    return scored.withColumn(
        "predicted", decode_labels(F.col("best_class"), model.labels)
    )


def with_label_per_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``labels``, an array of each model's predicted label for ``letters``, in one pass."""
    labels = []
    for i, model in enumerate(models):
        df = with_margins(df, model, f"margins_{i}")
        labels.append(decode_labels(best_class(F.col(f"margins_{i}")), model.labels))
    return df.withColumn("labels", F.array(*labels))


def labels_by_version(
    df: DataFrame, models: Mapping[int, Model], current: int, *keep_cols: str
) -> DataFrame:
    """Return one row per text and ``model_version``, with that version's ``label`` and the ``current_label``."""
    versions = list(models)
    version_to_label = F.map_from_arrays(
        F.lit(versions).cast("array<bigint>"), "labels"
    )
    return with_label_per_model(with_letters(df), list(models.values())).select(
        *keep_cols,
        F.col("labels")[versions.index(current)].alias("current_label"),
        F.explode(version_to_label).alias("model_version", "label"),
    )


def explode_classes(predictions: DataFrame, model: Model, *keep_cols: str) -> DataFrame:
    """Explode each prediction into one row per class: ``class_index, label, margin, probability, is_predicted``."""
    class_pos = F.col("place")
    per_class = predictions.select(
        *keep_cols,
        "margins",
        "score",
        "best_class",
        F.posexplode_outer("margins").alias("place", "margin"),
    )
    return per_class.select(
        *keep_cols,
        F.get(
            F.lit([model_class.class_index for model_class in model.classes]), class_pos
        ).alias("class_index"),
        decode_labels(class_pos, model.labels).alias("label"),
        "margin",
        probability(F.col("margin"), F.col("margins"), F.col("score")).alias(
            "probability"
        ),
        (class_pos == F.col("best_class")).alias("is_predicted"),
    )
