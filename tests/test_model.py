"""Tests for model inference and persistence."""

import math

import pytest
from pyspark.sql import functions as F

from tests.test_plans_scale import settings
from textscore.operators.frames import create_small_df
from textscore.operators.messages import with_text
from textscore.operators.model import Model, explode_classes, predict
from textscore.operators.salting import join_salted
from textscore.operators.term_lookup import TermVectors
from textscore.operators.terms import with_letters
from textscore.plans.features import index_validation_labels
from textscore.sources.dataset import Dataset
from textscore.sources.model_store import (
    latest_model_from_tables,
    list_generations,
    load_model,
    load_notes,
    save_model,
)


def collect_predictions(spark, model, *texts):
    predictions_df = predict(
        create_small_df(spark, [(text,) for text in texts], "text string"), model
    )
    return [(row.predicted, row.score) for row in predictions_df.collect()]


def test_text_without_known_terms_uses_intercepts_and_breaks_ties_by_class_order(
    spark, odd
):
    expected_score = pytest.approx(1 / (2 + math.exp(-0.75)))
    assert (
        collect_predictions(spark, odd.model, "unknown words", "the", " ")
        == [("Neutral", expected_score)] * 3
    )


def test_predict_overwrites_existing_prediction(spark, odd):
    scored_df = predict(
        create_small_df(spark, [("day",)], "text string"), odd.models[1]
    )
    assert (
        scored_df.first().predicted,
        predict(scored_df, odd.model).first().predicted,
    ) == ("Irrelevant", "Neutral")


def test_very_long_text_does_not_overflow(spark, odd):
    long_text_df = create_small_df(spark, [("bad " * 50_000,)], "text string")
    rows = explode_classes(predict(long_text_df, odd.model), odd.model).collect()
    assert [(row.class_index, row.probability) for row in rows] == [
        (0, 0.0),
        (1, 1.0),
        (2, 0.0),
        (4, 0.0),
    ]
    assert rows[1].margin == 100_000.5


def test_prediction_is_identical_regardless_of_word_order(spark, sample_dir):
    model = Dataset(spark, sample_dir).model
    words = [row.term for row in model.terms.filter("term <> ''").take(200)]
    forward_result, reversed_result = collect_predictions(
        spark, model, " ".join(words), " ".join(reversed(words))
    )
    assert forward_result == reversed_result


def test_join_fallback_for_large_term_table_matches_in_memory_lookup(spark, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    vectors_df = dataset.model.terms.select("term", F.col("weights").alias("vector"))
    in_memory = TermVectors(vectors_df, 3, dataset.analyzer)
    join_based = TermVectors(vectors_df, 3, dataset.analyzer, max_numbers=30)
    assert (in_memory.n_terms, join_based.n_terms) == (5000, None)
    edge_cases_df = create_small_df(
        spark, [(-1, None), (-2, " "), (-3, "")], "id bigint, text string"
    )
    texts_df = with_letters(
        with_text(dataset.table("stored_messages"))
        .select("id", "text")
        .union(edge_cases_df)
    )
    assert sorted(join_based.with_sums(texts_df, "sums").collect()) == sorted(
        in_memory.with_sums(texts_df, "sums").collect()
    )
    indexed_df = texts_df.withColumn("place", F.expr("int(pmod(id, 3))"))
    join_rows, lookup_rows = (
        sorted(vectors.strongest_terms(indexed_df, "place", 2, "id").collect())
        for vectors in (join_based, in_memory)
    )
    assert join_rows == lookup_rows


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    lookup_df = spark.range(50).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_rows = (
            join_salted(skewed_df, lookup_df, "key", ["id"], "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert (
        len(joined_rows) == 30_000
        and sum(row.found is not None for row in joined_rows) == 10_017
    )
    assert all(
        len({row.task for row in joined_rows if row.key == key}) > 3
        for key in ("hot", None)
    )


def test_loads_latest_model_from_long_version_history(spark, odd):
    classes_df = spark.range(30_000).selectExpr(
        "id DIV 3 AS model_version",
        "int(id % 3) AS class_index",
        "string(id) AS label",
        "0D AS intercept",
    )
    model = latest_model_from_tables(classes_df, odd.table("model_terms"), odd.analyzer)
    assert (model.version, model.labels) == (9999, ["29997", "29998", "29999"])


def test_indexes_high_cardinality_labels(spark, tmp_path):
    posts_df = spark.range(12_000).selectExpr(
        "id", "'brand' AS entity", "string(id) AS sentiment", "'text' AS text"
    )
    for table_name in ("training_posts", "validation_posts"):
        posts_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    rows = index_validation_labels(spark, str(tmp_path)).collect()
    assert (
        len({row.label_index for row in rows if row.decoded_label == str(row.id)})
        == len(rows)
        == 12_000
    )


def test_save_replaces_current_model_and_keeps_earlier_generations(spark, odd, folder):
    save_model(odd.models[1], folder)
    save_model(odd.model, folder, {"accuracy": 0.5})
    loaded = load_model(folder)
    assert (loaded.version, loaded.classes, loaded.analyzer) == (
        5,
        odd.model.classes,
        odd.analyzer,
    )
    assert collect_predictions(
        spark, loaded, "good day", "@a bad"
    ) == collect_predictions(spark, odd.model, "good day", "@a bad")
    assert (load_notes(folder), load_model(folder, generation=1).version) == (
        {"accuracy": 0.5},
        1,
    )


def test_failed_save_preserves_previous_model(odd, folder, tmp_path):
    save_model(odd.models[1], folder)
    failing_terms_df = odd.model.terms.withColumn(
        "idf", F.raise_error("disk full").cast("double")
    )
    with pytest.raises(Exception, match="disk full"):
        save_model(Model(odd.model.classes, failing_terms_df, odd.analyzer), folder)
    assert list_generations(folder) == [1] and load_model(folder).terms.count() == 2
    assert len(list(tmp_path.iterdir())) == 1


def test_load_from_empty_folder_raises(folder):
    with pytest.raises(FileNotFoundError, match="No model has been saved"):
        load_model(folder)
