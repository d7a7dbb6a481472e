"""Tests for model training, checked against a fully converged reference solver and holdout accuracy."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from textscore.jobs.training import retrain_and_promote, train_from_csv
from textscore.operators.corpus import prepare_posts
from textscore.operators.frames import create_small_df
from textscore.operators.metrics import labeled_predictions
from textscore.operators.model import predict
from textscore.operators.selection import cross_validate
from textscore.operators.terms import NEGATIONS, Analyzer
from textscore.operators.training import EmptyVocabularyError, fit_model, weight_rows
from textscore.plans import training
from textscore.sources.csv_corpus import write_labeled_csv
from textscore.sources.dataset import Dataset
from textscore.sources.model_store import (
    list_generations,
    load_model,
    load_notes,
    save_model,
)
from textscore.sources.reports import REPORT_FILE


@pytest.fixture(scope="module")
def stop_words(sample_dir):
    return {row["word"] for row in brute_force.read_table(sample_dir, "stop_words")}


@pytest.fixture(scope="module")
def training_posts(sample_dir):
    return brute_force.read_prepared_posts(sample_dir, "training_posts")


@pytest.fixture(scope="module")
def validation_posts(sample_dir):
    return brute_force.read_prepared_posts(sample_dir, "validation_posts")


@pytest.fixture(scope="module")
def problem(training_posts, stop_words):
    return brute_force.ReferenceLogisticRegression(training_posts, stop_words)


def create_posts_df(spark, *rows):
    rows_with_ids = [(post_id, *row) for post_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, "id bigint, text string, target string"
    )


def compute_accuracy(rows, label_col="target") -> float:
    return sum(row[label_col] == row.predicted for row in rows) / len(rows)


def compute_majority_baseline(rows) -> float:
    return max(Counter(row.target for row in rows).values()) / len(rows)


@pytest.mark.parametrize(
    "query, l1_ratio",
    [(training.fit_classifier_weights, 0.0), (training.fit_sparse_classifier, 0.5)],
)
def test_weights_approximately_minimize_objective(
    spark, sample_dir, problem, query, l1_ratio
):
    rows = query(spark, sample_dir).collect()
    assert {row.term: row.term_index for row in rows} == problem.vocabulary | {None: -1}
    weights = np.full((len(problem.vocabulary) + 1, len(problem.labels)), np.nan)
    for row in rows:
        weights[row.term_index, problem.labels.index(row.label)] = row.weight
    min_loss = problem.objective(*problem.solve(0.01, l1_ratio), 0.01, l1_ratio)
    assert (
        0.999 * min_loss
        <= problem.objective(weights[:-1], weights[-1], 0.01, l1_ratio)
        <= 1.02 * min_loss
    )
    assert len(rows) == weights.size and (np.mean(weights == 0) > 0.5) == (l1_ratio > 0)


def test_train_from_csv_saves_evaluated_model(spark, sample_dir, folder):
    dataset = Dataset(spark, sample_dir)
    for name in ("training_posts", "validation_posts"):
        write_labeled_csv(dataset.table(name), (folder / name).path)
    paths = (folder / "training_posts").path, (folder / "validation_posts").path
    metrics = train_from_csv(*paths, folder / "model", dataset.analyzer)
    rows = labeled_predictions(
        prepare_posts(dataset.table("validation_posts")), load_model(folder / "model")
    ).collect()
    expected_f1 = brute_force.weighted_f1(
        [row.target for row in rows], [row.predicted for row in rows]
    )
    assert metrics == pytest.approx((len(rows), compute_accuracy(rows), expected_f1))
    assert metrics.accuracy >= compute_majority_baseline(rows) + 0.17
    assert load_notes(folder / "model") == metrics._asdict()


def test_trains_with_negations_and_bigrams(
    spark, sample_dir, training_posts, stop_words
):
    rows = training.train_with_negations(spark, sample_dir).collect()
    reference = brute_force.ReferenceLogisticRegression(
        training_posts, stop_words - NEGATIONS, word_pairs=True
    )
    assert [row.n_features for row in rows] == np.count_nonzero(
        reference.features(rows), axis=1
    ).tolist()
    assert compute_accuracy(rows) >= compute_majority_baseline(rows) + 0.2


def test_polarity_model_accuracy_on_holdout_set(spark, sample_dir, tmp_path):
    rows = training.train_polarity_model(spark, sample_dir, str(tmp_path)).collect()
    posts = brute_force.read_table(sample_dir, "polarity_posts")
    valid_ids = [
        post["id"]
        for post in posts
        if post["text"] and None not in (post["id"], post["polarity"])
    ]
    assert sorted(row.id for row in rows) == sorted(
        post_id for post_id in valid_ids if post_id % 5 == 0
    )
    assert compute_accuracy(rows, "polarity") >= 0.65 and all(
        0.5 <= row.score <= 1 for row in rows
    )
    assert (
        f"{compute_accuracy(rows, 'polarity'):.4f}"
        in (tmp_path / REPORT_FILE).read_text()
    )


def test_long_document_accuracy_on_holdout_set(spark, sample_dir):
    rows = training.classify_long_documents(spark, sample_dir).collect()
    assert compute_accuracy(rows, "lang") >= 0.9 and all(
        row.doc_id % 5 == 0 for row in rows
    )


def test_grid_search_evaluates_all_configs_and_saves_best_model(
    spark, sample_dir, folder, training_posts, validation_posts, stop_words
):
    rows = training.tune_hyperparameters(spark, sample_dir, folder.path).collect()
    assert [row[1:3] for row in rows] == [
        (size, strength) for size in (1000, 5000) for strength in (0.001, 0.01, 0.1)
    ]
    for row in rows:
        reference = brute_force.ReferenceLogisticRegression(
            training_posts, stop_words, row.vocabulary_limit
        )
        assert row.n_terms == len(reference.vocabulary)
        assert row[4:7] == pytest.approx(
            reference.quality(validation_posts, row.l2_strength), abs=0.03
        )
    (best,) = [row for row in rows if row.is_best]
    assert (
        best.weighted_f1
        == max(row.weighted_f1 for row in rows)
        == load_notes(folder)["weighted_f1"]
    )
    assert load_model(folder).terms.count() == best.n_terms


def test_cross_validation_excludes_holdout_fold_from_training(
    spark, sample_dir, training_posts, stop_words
):
    rows = training.cross_validate_model(spark, sample_dir).collect()
    assert [row.fold for row in rows] == list(range(5))
    for row in rows:
        holdout_split = [
            post for post in training_posts if (post["id"] or 0) % 5 == row.fold
        ]
        train_split = [
            post for post in training_posts if (post["id"] or 0) % 5 != row.fold
        ]
        reference = brute_force.ReferenceLogisticRegression(train_split, stop_words)
        assert (row.n_train, row.n_terms) == (
            len(train_split),
            len(reference.vocabulary),
        )
        assert row[3:] == pytest.approx(
            reference.quality(holdout_split, 0.01), abs=0.03
        )


def test_cross_validation_with_all_posts_in_one_fold(spark):
    posts_df = create_posts_df(spark, *[("good", "P"), ("bad", "N")] * 5).selectExpr(
        "id * 5 AS id", "text", "target"
    )
    assert cross_validate(posts_df, Analyzer.of([]))[:2] == [
        (0, 0, 0, 0, None, None),
        (1, 10, 2, 0, None, None),
    ]


def test_binary_model_has_zero_weights_for_first_label_and_constant_terms(spark):
    model = fit_model(
        create_posts_df(spark, *[("all good", "P")] * 6, *[("all bad", "N")] * 5),
        Analyzer.of([]),
    )
    weights = {
        (row.label, row.term): row.weight for row in weight_rows(model).collect()
    }
    assert [weights["P", term] for term in ("all", "good", "bad", None)] == [0, 0, 0, 0]
    assert weights["N", "good"] < weights["N", "all"] == 0 < weights["N", "bad"]


def test_single_class_model_predicts_its_only_label(spark):
    posts_df = create_posts_df(spark, *[("good", "P")] * 5)
    assert predict(posts_df, fit_model(posts_df, Analyzer.of([]))).select(
        "predicted", "score"
    ).first() == ("P", 1.0)


def test_too_few_posts_raise_empty_vocabulary_error(spark):
    with pytest.raises(
        EmptyVocabularyError,
        match="No term occurs in at least 5 of the 2 training posts",
    ):
        fit_model(create_posts_df(spark, ("good", "P"), ("bad", "N")), Analyzer.of([]))


def test_worse_candidate_is_not_promoted(
    spark, sample_dir, folder, problem, validation_posts
):
    deployed, candidate = training.retrain_and_promote(
        spark, sample_dir, folder.path
    ).collect()
    assert (
        deployed.weighted_f1 > candidate.weighted_f1 > 0.5
        and deployed.n_rows == candidate.n_rows
    )
    labels = load_model(folder).labels
    eval_posts = [post for post in validation_posts if post["target"] in labels]
    expected_metrics = problem.quality(eval_posts, strength=0.01)
    assert (
        candidate.n_rows,
        candidate.accuracy,
        candidate.weighted_f1,
    ) == pytest.approx(expected_metrics, abs=0.03)
    assert (deployed.is_active, candidate.is_active, list_generations(folder)) == (
        True,
        False,
        [1],
    )


def test_candidate_is_promoted_only_if_strictly_better(spark, odd, folder):
    save_model(odd.model, folder)
    posts_df = create_posts_df(
        spark, *[("superb", "Positive"), ("dismal", "Negative")] * 5
    )
    assert [
        retrain_and_promote(posts_df, posts_df, folder).promoted for _ in range(2)
    ] == [True, False]
    assert list_generations(folder) == [1, 2] and load_model(folder).labels == [
        "Negative",
        "Positive",
    ]
