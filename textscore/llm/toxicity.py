"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learnt from the labels, so it adapts to the languages in the corpus. Featurizing a training text with a
lexicon built from that same text would leak its label and make the trees over-rely on the lexicon. The texts are
therefore split into folds, and each is featurized with its out-of-fold lexicon. One fold is held out from tree
training and used for calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.llm.tasks import map_batches, iter_slices, with_text_columns
from textscore.llm.toxicity_features import GRADE_RATIOS, Lexicon, count_terms
from textscore.llm.words import shingle_hashes
from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import create_small_df, top_k_per_group

_N_FOLDS = 5
_SHINGLE_WORDS = 3
_ROWS_PER_TASK = 25_000
_CALIBRATION_PRIOR_ROWS = 100
_CLEAN_COLS = [f"clean_{fold}" for fold in range(_N_FOLDS)]
_TOXIC_COLS = [f"toxic_{fold}" for fold in range(_N_FOLDS)]


@dataclass(frozen=True)
class ToxicityConfig:
    """Toxicity classifier settings. Training uses at most ``max_rows`` labelled documents, sampled by id hash.

    The lexicon keeps the ``max_terms`` most predictive terms among those in at least ``min_toxic_texts`` toxic texts.
    """

    max_rows: int = 50_000
    max_terms: int = 50_000
    min_toxic_texts: int = 3
    n_trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If training lacked toxic or clean examples, it has no trees and always predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``. Other labels, including null, are ignored.

    Exact duplicates and most near-duplicates are removed within each label. Otherwise every word of a heavily
    duplicated toxic text would enter the lexicon.
    """
    sample_df = materialize(
        _sample_training_data(docs, labels, config, id_col, text_col, label_col)
    )
    label_fold_counts = np.zeros((2, _N_FOLDS))
    for label, fold, n_texts in sample_df.groupBy("label", "fold").count().collect():
        label_fold_counts[label, fold] = n_texts
    base_rate = float(label_fold_counts[1].sum() / max(label_fold_counts.sum(), 1))
    if not label_fold_counts[:, 1:].sum(axis=1).all():
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _fit_lexicons(sample_df, label_fold_counts, config)
    features_df = map_batches(
        sample_df,
        partial(_extract_features, lexicons=out_of_fold_lexicons),
        "label int, fold int, x array<double>",
    )
    # MLlib samples by row position, so partition and sort by value to keep training deterministic.
    examples_df = materialize(features_df).repartitionById(
        int(label_fold_counts.sum()) // _ROWS_PER_TASK + 1, F.hash("x")
    )
    examples_df = examples_df.sortWithinPartitions("x", "label").withColumn(
        "features", array_to_vector("x")
    )
    trees = GBTClassifier(
        maxIter=config.n_trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        maxBins=128,
        featureSubsetStrategy="onethird",
        minInstancesPerNode=math.isqrt(int(label_fold_counts.sum(axis=1).min())),
        seed=0,
    ).fit(examples_df.filter("fold > 0"))
    return ToxicityModel(
        base_rate,
        lexicon,
        trees,
        _fit_calibration(
            examples_df.filter("fold = 0"), label_fold_counts[:, 0].sum(), trees
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, replacing any existing column of that name.

    The score depends only on the text, which is never truncated. A null text is scored as an empty string. All rows
    are preserved, including duplicates and rows with nulls in other columns.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.base_rate))
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    df = with_text_columns(
        df,
        "text",
        lambda texts: {"x": [*lexicon.value.features(texts)]},
        "x array<double>",
    )
    scored_df = model.calibration.transform(
        _with_margin(df.withColumn("features", array_to_vector("x")), model.trees)
    )
    return scored_df.select(
        F.col("row").withField("score", F.col("prediction")).alias("row")
    ).select("row.*")


def _fit_calibration(
    holdout_df: DataFrame, n_rows: float, trees: GBTClassificationModel
) -> IsotonicRegressionModel:
    """Fit a monotonic calibration curve from 0 to 1.

    Labels are shrunk towards the trees' predictions to avoid overfitting a small holdout set.
    """
    label_weight = float(n_rows / (n_rows + _CALIBRATION_PRIOR_ROWS))
    smoothed_label = label_weight * F.col("label") + (1 - label_weight) * F.col(
        "margin"
    )
    endpoints_df = create_small_df(
        holdout_df.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "margin double, label double"
    )
    return IsotonicRegression(featuresCol="margin").fit(
        endpoints_df.union(
            _with_margin(holdout_df, trees).select("margin", smoothed_label)
        )
    )


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("margin")
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    texts_df = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    valid_labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels_df = (
        valid_labels_df.filter("label IN (0, 1)")
        .distinct()
        .join(texts_df.select("id").distinct(), "id")
    )
    sampled_labels_df = valid_labels_df.orderBy(
        F.xxhash64("id"), F.desc("label")
    ).limit(config.max_rows)
    labelled_df = texts_df.join(
        broadcast_if_small(sampled_labels_df, config.max_rows), "id"
    )
    hashed_df = with_text_columns(
        labelled_df, "text", _min_shingle_hashes, "least_shingle bigint"
    )
    deduplicated_df = top_k_per_group(
        hashed_df, ["least_shingle", "label"], [F.xxhash64("text")], 1
    )
    return deduplicated_df.select(
        "text", "label", F.pmod(F.hash("least_shingle"), F.lit(_N_FOLDS)).alias("fold")
    )


def _min_shingle_hashes(texts: pa.Array) -> dict:
    row_indices, hashes = shingle_hashes(texts, _SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, row_indices, hashes.view(np.int64))
    return {"least_shingle": min_hashes}


def _fit_lexicons(
    sample_df: DataFrame, label_fold_counts: np.ndarray, config: ToxicityConfig
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    counts_df = map_batches(
        sample_df,
        _count,
        "term string, "
        + ", ".join(f"{name} bigint" for name in _CLEAN_COLS + _TOXIC_COLS),
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _CLEAN_COLS + _TOXIC_COLS)
    )
    toxic_total = sum(map(F.col, _TOXIC_COLS))
    clean_total = sum(map(F.col, _CLEAN_COLS))
    ranked_df = totals_df.filter(toxic_total >= config.min_toxic_texts).orderBy(
        F.desc(toxic_total / (clean_total + 1)), "term"
    )
    table = ranked_df.limit(config.max_terms).toArrow()
    terms = table["term"].combine_chunks()
    clean_counts, toxic_counts = (
        np.column_stack([table[name].to_numpy() for name in names])
        for names in (_CLEAN_COLS, _TOXIC_COLS)
    )

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        n_clean, n_toxic = label_fold_counts @ fold_mask
        ratios = (toxic_counts @ fold_mask / max(n_toxic, 1)) / (
            (clean_counts @ fold_mask + 1) / (n_clean + 1)
        )
        grades = np.searchsorted(GRADE_RATIOS, ratios, side="right").astype(np.int8)
        is_selected = (grades > 0) & (
            toxic_counts @ fold_mask >= config.min_toxic_texts
        )
        return Lexicon(terms.filter(is_selected), grades[is_selected])

    return [
        build_lexicon(np.arange(_N_FOLDS) != held_out_fold)
        for held_out_fold in range(_N_FOLDS + 1)
    ]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            classes = (
                sub_batch["label"].to_numpy() * _N_FOLDS + sub_batch["fold"].to_numpy()
            )
            terms, counts = count_terms(sub_batch["text"], classes, 2 * _N_FOLDS)
            yield pa.record_batch(
                [terms, *map(pa.array, counts.T)], ["term", *_CLEAN_COLS, *_TOXIC_COLS]
            )


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            for sub_batch in (
                fold_batch[row_slice] for row_slice in iter_slices(fold_batch["text"])
            ):
                yield sub_batch.select(["label", "fold"]).append_column(
                    "x", pa.array([*lexicon.features(sub_batch["text"])])
                )
