"""Convert classifiers to and from MLlib pipelines."""

import json
import uuid
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    IDFModel,
    IndexToString,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Row, SparkSession

from textscore.folders import Folder, create_scratch_folder
from textscore.operators.bounded import fetch_if_small
from textscore.operators.model import Model
from textscore.operators.terms import Analyzer
from textscore.operators.training import model_from_regression

STAGES = (
    Tokenizer,
    StopWordsRemover,
    CountVectorizerModel,
    IDFModel,
    LogisticRegressionModel,
    IndexToString,
)

# MLlib stores all weights in one object and serializes it with every task: 400 MB at this limit.
MAX_EXPORTED_WEIGHTS = 50_000_000


def from_pipeline(spark: SparkSession, pipeline: PipelineModel) -> Model:
    """Convert a ``STAGES`` pipeline to a model whose predictions on raw text match the pipeline's on cleaned text."""
    if tuple(map(type, pipeline.stages)) != STAGES:
        raise ValueError(
            f"Expected the stages {', '.join(stage.__name__ for stage in STAGES)}."
        )
    _, remover, vectorizer, idf, regression, label_converter = pipeline.stages
    if vectorizer.getBinary() or vectorizer.getMinTF() != 1:
        raise ValueError("Only pipelines that use plain term counts can be taken over.")
    stop_words = [
        word if remover.getCaseSensitive() else word.lower()
        for word in remover.getStopWords()
    ]
    vocabulary = pa.table({"term": vectorizer.vocabulary, "idf": idf.idf.toArray()})
    return model_from_regression(
        spark,
        regression,
        label_converter.getLabels(),
        vocabulary,
        Analyzer.of(stop_words),
    )


def to_pipeline(model: Model) -> PipelineModel:
    """Convert a model to a ``STAGES`` pipeline whose predictions on ``cleaned_text`` match the model's on raw text.

    The pipeline adds the ``probability``, ``prediction`` and ``predicted_label`` columns.
    """
    if model.analyzer.word_pairs:
        raise ValueError("A model of word pairs cannot be expressed in these stages.")
    spark = model.terms.sparkSession
    n_classes = len(model.classes)
    if (
        terms := fetch_if_small(
            model.joinable_terms(), MAX_EXPORTED_WEIGHTS // n_classes
        )
    ) is None:
        raise ValueError(
            f"MLlib cannot hold a model of more than {MAX_EXPORTED_WEIGHTS:,} weights."
        )
    terms, n_terms = terms.sort_by("term"), terms.num_rows
    weights = DenseMatrix(
        n_classes, n_terms, terms["weights"].combine_chunks().flatten().to_numpy()
    )
    regression_data = Row(
        numClasses=n_classes,
        numFeatures=n_terms,
        interceptVector=DenseVector(
            [model_class.intercept for model_class in model.classes]
        ),
        coefficientMatrix=weights,
        isMultinomial=True,
    )
    idf_data = Row(
        idf=DenseVector(terms["idf"].to_numpy()), docFreq=[0] * n_terms, numDocs=0
    )
    stop_words = sorted(model.analyzer.stop_words)
    stages = [
        Tokenizer(inputCol="cleaned_text", outputCol="tokens"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol="terms",
            stopWords=stop_words,
            caseSensitive=True,
        ),
        CountVectorizerModel.from_vocabulary(
            terms["term"].to_pylist(), "terms", "term_counts"
        ),
        _build_fitted_stage(spark, IDFModel, "feature", idf_data)
        .setInputCol("term_counts")
        .setOutputCol("features"),
        _build_fitted_stage(
            spark,
            LogisticRegressionModel,
            "classification",
            regression_data,
            "numClasses",
            "numFeatures",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=model.labels
        ),
    ]
    return PipelineModel(stages)


def export_pipeline(model: Model, folder: Folder) -> None:
    """Save the model as a standard MLlib pipeline. Any previous export is moved to a hidden sibling folder."""
    if not set(folder.names()) <= {"metadata", "stages"}:
        raise FileExistsError(
            f"{folder.path} holds something other than a saved pipeline."
        )
    parent = folder / ".."
    name = PurePosixPath(folder.path).name
    with parent.publishing(name) as staging:
        to_pipeline(model).save(staging.path)
        if folder.exists():
            folder.move_to(parent / f"_replaced-{name}-{uuid.uuid4().hex}")


def _build_fitted_stage[T](
    spark: SparkSession,
    stage_class: type[T],
    package: str,
    data: Row,
    *int_columns: str,
) -> T:
    """Build a fitted stage by writing weights in MLlib's save format and loading them, as no constructor takes them."""
    folder = create_scratch_folder(spark)
    metadata = {
        "class": f"org.apache.spark.ml.{package}.{stage_class.__name__}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": stage_class.__name__,
        "paramMap": {},
        "defaultParamMap": {},
    }
    (folder / "metadata").publish_text("part-00000", json.dumps(metadata))
    df = spark.createDataFrame([data]).coalesce(1)
    df.withColumns({name: df[name].cast("int") for name in int_columns}).write.parquet(
        (folder / "data").path
    )
    return stage_class.load(folder.path)
