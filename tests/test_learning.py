"""Test incremental training of a saved model on streaming posts."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_data import write_rows
from tests.test_streaming import Feed
from textscore import schemas
from textscore.operators.blending import blend_models
from textscore.operators.frames import create_small_df
from textscore.operators.model import Model, predict
from textscore.plans import streams
from textscore.sources.dataset import Dataset
from textscore.sources.logs import FileSource
from textscore.sources.model_store import (
    list_generations,
    load_model,
    load_notes,
    save_model,
)
from textscore.streaming.learning import train_stream
from textscore.streaming.runner import AVAILABLE_NOW_TRIGGER


@pytest.fixture
def learn(folder, tmp_path):
    """Return a function that writes one post per label and ID, runs the training job and lists model generations."""
    source = FileSource((folder / "posts").create(), schemas.LABELED_POSTS)

    def run_training(word_by_label: dict[str, str], ids=range(200)) -> list[int]:
        posts = [
            (post_id, None, label, f"{word} {i}")
            for label, word in word_by_label.items()
            for i, post_id in enumerate(ids)
        ]
        write_rows(
            tmp_path / "posts" / f"{len(source.folder.names())}.parquet",
            schemas.LABELED_POSTS,
            posts,
        )
        train_stream(
            source, folder / "model", folder / "job", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        return list_generations(folder / "model")

    return run_training


def predict_labels(spark, model: Model, *texts: str) -> list[str]:
    return [
        row.predicted
        for row in predict(
            create_small_df(spark, list(zip(texts)), "text string"), model
        ).collect()
    ]


def test_buffers_posts_until_second_label_then_trains_exactly_once(
    spark, odd, folder, learn
):
    save_model(odd.model, folder / "model")
    assert learn({"Positive": "superb", "Mixed": "unknown"}) == [1]
    assert learn({"Negative": "dismal"}) == [1, 2]
    Feed(folder, None).forget_last_commit()
    assert learn({}) == [1, 2] and load_notes(folder / "model")["n_new_posts"] == 400
    model = load_model(folder / "model")
    assert model.labels == odd.model.labels
    assert (
        predict_labels(spark, model, "superb", "dismal", "good", "bad")
        == ["Positive", "Negative"] * 2
    )


def test_trains_on_irrelevant_label_when_model_includes_it(spark, odd, folder, learn):
    save_model(odd.models[1], folder / "model")
    assert learn({"Positive": "superb", "Irrelevant": "weather"}) == [1, 2]
    assert predict_labels(spark, load_model(folder / "model"), "superb", "weather") == [
        "Positive",
        "Irrelevant",
    ]


def test_skips_deployment_when_null_id_posts_do_not_improve_model(odd, folder, learn):
    save_model(odd.model, folder / "model")
    assert learn({"Positive": "good", "Negative": "bad"}, ids=[None] * 200) == [1]


def test_skips_deployment_for_batch_with_swapped_labels(spark, sample_dir, folder):
    dataset = Dataset(spark, sample_dir)
    source = FileSource(folder / "posts", schemas.LABELED_POSTS)
    save_model(dataset.model, folder / "model")
    swapped_df = dataset.table("training_posts").replace(
        {"Positive": "Negative", "Negative": "Positive"}, subset="sentiment"
    )
    swapped_df.write.parquet(source.folder.path)
    train_stream(
        source, folder / "model", folder / "job", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert list_generations(folder / "model") == [1]


def test_blend_models_preserves_existing_terms_and_effective_weights(spark, odd):
    term_col = F.translate(
        F.col("id").cast("string"), "0123456789", "abcdefghij"
    ).alias("term")
    terms_df = spark.range(20_000).select(
        term_col, F.lit(2.0).alias("idf"), F.lit([0.5, -1.0, 0.25]).alias("weights")
    )
    blended = blend_models(
        Model(odd.models[1].classes, terms_df, odd.analyzer), 1000, odd.models[1], 500
    ).terms.collect()
    effective_weights = [
        [row.idf * weight for weight in row.weights]
        for row in blended
        if row.term not in ("good", "day")
    ]
    assert (
        len(blended) == 20_002
        and effective_weights == [pytest.approx([1.0, -2.0, 0.5])] * 20_000
    )


def test_training_on_in_distribution_posts_does_not_reduce_f1(spark, sample_dir):
    baseline, *updates = streams.stream_incremental_training(
        spark, sample_dir
    ).collect()
    assert all(updated.weighted_f1 >= baseline.weighted_f1 for updated in updates)


def test_training_on_drifted_feed_uses_all_posts_and_improves_f1(spark, sample_dir):
    baseline, updated = streams.learn_drifting_feed(spark, sample_dir).collect()
    posts = brute_force.read_prepared_posts(sample_dir, "labelled_feed")
    assert updated.n_new_posts == sum(
        post["target"] in ("Positive", "Negative", "Neutral") for post in posts
    )
    assert updated.weighted_f1 > baseline.weighted_f1 + 0.03
