"""Parity tests that compare training and scoring with an equivalent MLlib pipeline."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    IndexToString,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
)

from textscore.cli import main
from textscore.functions.text import clean_text
from textscore.operators.corpus import prepare_posts
from textscore.operators.model import predict
from textscore.operators.terms import Analyzer
from textscore.operators.training import fit_model
from textscore.sources.dataset import Dataset
from textscore.sources.mllib import export_pipeline, from_pipeline
from textscore.sources.model_store import load_model


@pytest.fixture(scope="module")
def posts(spark, tiny_dir):
    return prepare_posts(Dataset(spark, tiny_dir).table("training_posts")).withColumn(
        "step0", clean_text("text")
    )


@pytest.fixture(scope="module")
def stages(posts) -> PipelineModel:
    indexer = StringIndexer(inputCol="target", outputCol="label").fit(posts)
    feature_stages = [
        Tokenizer(),
        StopWordsRemover(),
        CountVectorizer(vocabSize=5000, minDF=5),
        IDF(),
    ]
    chained_stages = [
        stage.setInputCol(f"step{i}").setOutputCol(f"step{i + 1}")
        for i, stage in enumerate(feature_stages)
    ]
    classifier = LogisticRegression(featuresCol="step4", maxIter=20, regParam=0.01)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="expected", labels=indexer.labels
    )
    return Pipeline(stages=[*chained_stages, classifier, label_decoder]).fit(
        indexer.transform(posts)
    )


def assert_same_predictions(posts, pipeline_model, model, tolerance):
    predictions_df = predict(pipeline_model.transform(posts), model)
    for row in predictions_df.select(
        "expected", "probability", "predicted", "score"
    ).collect():
        assert (row.predicted, row.score) == (
            row.expected,
            pytest.approx(max(row.probability), abs=tolerance),
        )


def test_trained_model_matches_mllib_predictions(posts, stages):
    model = fit_model(posts, Analyzer.of())
    assert model.labels == stages.stages[-1].getLabels()
    assert_same_predictions(posts, stages, model, tolerance=1e-6)


def test_imported_model_matches_mllib_predictions(posts, stages, folder):
    stages.save((folder / "mllib").path)
    main(
        [
            "import-model",
            "--mllib",
            (folder / "mllib").path,
            "--model",
            (folder / "model").path,
        ]
    )
    assert_same_predictions(
        posts, stages, load_model(folder / "model"), tolerance=1e-12
    )


def test_exported_pipeline_overwrites_previous_export_and_scores_stream(odd, folder):
    for model in odd.models.values():
        export_pipeline(model, folder / "export")
    exported_model = PipelineModel.load((folder / "export").path)
    predictions = []
    assert exported_model.stages[-1].getLabels() == odd.model.labels
    texts_df = (
        odd.source("training_posts")
        .stream()
        .dropna(subset="text")
        .withColumn("cleaned_text", clean_text("text"))
    )
    predictions_df = predict(exported_model.transform(texts_df), odd.model).select(
        "predicted_label", "predicted"
    )
    writer = predictions_df.writeStream.foreachBatch(
        lambda batch_df, _: predictions.extend(batch_df.collect())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=(folder / "progress").path).awaitTermination()
    assert predictions and all(
        mllib_label == native_label for mllib_label, native_label in predictions
    )
    with pytest.raises(FileExistsError, match="something other than a saved pipeline"):
        export_pipeline(odd.model, folder)


def test_import_rejects_unexpected_pipeline_stages(spark):
    with pytest.raises(ValueError, match="Expected the stages"):
        from_pipeline(spark, PipelineModel([Tokenizer()]))
