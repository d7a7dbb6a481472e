"""Reading, exporting and scoring rows of the message table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.documents import update_processed_data, parse_processed_data
from textscore.functions.json_values import to_json_string
from textscore.functions.labels import normalize_sentiment
from textscore.operators.frames import share_of_group, with_column_evaluated_once
from textscore.operators.model import Model, predict


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``text`` and ``source`` from ``raw_data``."""
    return messages.withColumns(
        {"text": F.col("raw_data.text"), "source": F.col("raw_data.source")}
    )


def filter_with_text(messages: DataFrame) -> DataFrame:
    """Return the messages with non-null text, adding ``text`` and ``source``."""
    return with_text(messages).filter(F.col("text").isNotNull())


def with_stored_score(messages: DataFrame) -> DataFrame:
    """Parse ``processed_data`` into ``sentiment``, ``score`` and ``has_document`` (whether it is a JSON object).

    A message counts as scored if its sentiment is not null.
    """
    parsed = F.col("stored")
    fields = {
        "sentiment": parsed["sentiment"],
        "score": parsed["score"],
        "has_document": parsed.isNotNull(),
    }
    return (
        with_column_evaluated_once(
            messages, "stored", parse_processed_data(F.col("processed_data"))
        )
        .withColumns(fields)
        .drop("stored")
    )


def flatten_messages(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten messages to ``keep_cols`` plus ``id, text, source, sentiment, score, ingested_at``."""
    flattened = with_stored_score(with_text(messages))
    return flattened.select(
        *keep_cols, "id", "text", "source", "sentiment", "score", "ingested_at"
    )


def to_json_lines(messages: DataFrame) -> DataFrame:
    """Serialize each message as a JSON line with ``id``, ``rawData``, ``processedData`` and ``ingestedAt``.

    ``processed_data`` is embedded as stored if it is a JSON object, and otherwise as a string to keep the line valid.
    """
    document = F.col("processed_data")
    single_line_json = F.replace(F.replace(document, F.lit("\n")), F.lit("\r"))
    line = F.concat(
        F.lit('{"id":'),
        F.col("id").cast("string"),
        F.lit(',"rawData":'),
        F.coalesce(F.to_json("raw_data", {"ignoreNullFields": "false"}), F.lit("null")),
        F.lit(',"processedData":'),
        F.when(F.col("has_document"), single_line_json).otherwise(
            to_json_string(document)
        ),
        F.lit(',"ingestedAt":"'),
        F.replace(F.col("ingested_at").cast("string"), F.lit(" "), F.lit("T")),
        F.lit('"}'),
    )
    return with_stored_score(messages).select(line.alias("value"))


def patch_processed_data(
    messages: DataFrame, condition: Column, sentiment: Column, score: Column
) -> DataFrame:
    """Set the sentiment and score in ``processed_data`` for rows matching ``condition``; other rows are unchanged."""
    document = F.col("processed_data")
    patched = F.when(
        condition, update_processed_data(document, sentiment, score)
    ).otherwise(document)
    return messages.withColumn("processed_data", patched)


def score_messages(messages: DataFrame, model: Model, only_unscored: bool) -> DataFrame:
    """Return all messages with predictions written to ``processed_data``, in one pass without a shuffle.

    Adds ``was_scored_now`` and ``previous_sentiment``. Messages without text are unchanged.
    """
    parsed = with_stored_score(with_text(messages)).withColumnRenamed(
        "sentiment", "previous_sentiment"
    )
    should_score = F.col("text").isNotNull()
    if only_unscored:
        should_score &= F.col("previous_sentiment").isNull()
    predictions = predict(parsed, model, F.when(should_score, F.col("text")))
    patched = patch_processed_data(
        predictions,
        should_score,
        normalize_sentiment(F.col("predicted")),
        F.col("score"),
    )
    return patched.select(
        *messages.columns, should_score.alias("was_scored_now"), "previous_sentiment"
    )


def label_transitions(rescored: DataFrame) -> DataFrame:
    """Summarise old-to-new label transitions in the output of ``score_messages``."""
    transitions = (
        with_stored_score(rescored.filter("was_scored_now"))
        .groupBy(
            F.col("previous_sentiment").alias("old_sentiment"),
            F.col("sentiment").alias("new_sentiment"),
        )
        .agg(F.count("*").alias("n_messages"), F.avg("score").alias("mean_new_score"))
    )
    share = share_of_group("n_messages", "old_sentiment").alias("share_of_old")
    return transitions.select(
        "old_sentiment", "new_sentiment", "n_messages", share, "mean_new_score"
    )
