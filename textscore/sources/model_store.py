"""Save and load models.

A model folder holds numbered generations, and the latest is the current model. Saving commits a new generation with
an atomic rename, so a failed run leaves the previous model in service and jobs never load a partially written model.
"""

import json
from collections.abc import Mapping
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from textscore.folders import Folder
from textscore.operators.bounded import MAX_BROADCAST_ROWS, collect_bounded
from textscore.operators.corpus import MAX_LABELS
from textscore.operators.model import Model, ModelClass
from textscore.operators.terms import Analyzer

_GENERATION_PREFIX = "generation-"
_METADATA_FILE = "model.json"
_TERMS_SCHEMA = "term string, idf double, weights array<double>"


def list_generations(folder: Folder) -> list[int]:
    """Return the generation numbers saved in a folder, oldest first."""
    return [
        int(name.removeprefix(_GENERATION_PREFIX))
        for name in folder.names()
        if name.startswith(_GENERATION_PREFIX)
    ]


def save_model(
    model: Model, folder: Folder, notes: Mapping[str, Any] | None = None
) -> None:
    """Save ``model`` as a new generation. ``notes`` is custom metadata to store with it, such as validation metrics."""
    generation = max(list_generations(folder), default=0) + 1
    metadata = {
        "version": generation if model.version is None else model.version,
        "classes": [model_class._asdict() for model_class in model.classes],
        "stop_words": sorted(model.analyzer.stop_words),
        "word_pairs": model.analyzer.word_pairs,
        "notes": dict(notes or {}),
    }
    with folder.publishing(_format_generation_name(generation)) as staging:
        model.terms.select("term", "idf", "weights").hint("rebalance").write.parquet(
            (staging / "terms").path
        )
        staging.publish_text(_METADATA_FILE, json.dumps(metadata, indent=2))


def load_model(folder: Folder, generation: int | None = None) -> Model:
    """Load a model generation (default: latest), including its labels, stop words and vocabulary."""
    generation_folder = _generation_folder(folder, generation)
    metadata = json.loads(generation_folder.read_text(_METADATA_FILE))
    return Model(
        classes=tuple(ModelClass(**model_class) for model_class in metadata["classes"]),
        terms=folder.spark.read.schema(_TERMS_SCHEMA).parquet(
            (generation_folder / "terms").path
        ),
        analyzer=Analyzer(frozenset(metadata["stop_words"]), metadata["word_pairs"]),
        version=metadata["version"],
    )


def load_notes(folder: Folder, generation: int | None = None) -> dict[str, Any]:
    """Load the custom metadata saved with a model."""
    return json.loads(_generation_folder(folder, generation).read_text(_METADATA_FILE))[
        "notes"
    ]


def latest_model_from_tables(
    classes: DataFrame, terms: DataFrame, analyzer: Analyzer
) -> Model:
    """Build the latest model version from tables matching ``schemas.MODEL_CLASSES`` and ``MODEL_TERMS``."""
    sorted_rows = (
        _select_class_columns(classes)
        .orderBy(F.desc("model_version"))
        .take(MAX_LABELS + 1)
    )
    latest_rows = [
        row for row in sorted_rows if row.model_version == sorted_rows[0].model_version
    ]
    (model,) = _build_models(latest_rows, terms, analyzer).values()
    return model


def models_from_tables(
    classes: DataFrame, terms: DataFrame, analyzer: Analyzer
) -> dict[int, Model]:
    """Build every model in the class and term tables, keyed by version in ascending order."""
    return _build_models(
        collect_bounded(
            _select_class_columns(classes), MAX_BROADCAST_ROWS, "model classes"
        ),
        terms,
        analyzer,
    )


def _select_class_columns(classes: DataFrame) -> DataFrame:
    return classes.select("model_version", *ModelClass._fields)


def _build_models(
    class_rows: list[Row], terms: DataFrame, analyzer: Analyzer
) -> dict[int, Model]:
    if not class_rows:
        raise ValueError("The table of model classes is empty.")
    by_version = groupby(sorted(class_rows), key=lambda row: row.model_version)
    return {
        version: _model(version, list(version_rows), terms, analyzer)
        for version, version_rows in by_version
    }


def _model(
    version: int, class_rows: list[Row], terms: DataFrame, analyzer: Analyzer
) -> Model:
    if len(class_rows) > MAX_LABELS:
        raise ValueError(
            f"Model version {version} has more than {MAX_LABELS:,} classes."
        )
    version_terms = terms.filter(F.col("model_version") == version).select(
        "term", "idf", "weights"
    )
    return Model(
        tuple(ModelClass(*row[1:]) for row in class_rows),
        version_terms,
        analyzer,
        version,
    )


def _format_generation_name(generation: int) -> str:
    return f"{_GENERATION_PREFIX}{generation:08d}"


def _generation_folder(folder: Folder, generation: int | None) -> Folder:
    if (
        generation is None
        and (generation := max(list_generations(folder), default=None)) is None
    ):
        raise FileNotFoundError(f"No model has been saved in {folder.path}.")
    return folder / _format_generation_name(generation)
