"""Sentiment aggregations, model comparisons and prediction explanations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, decode_labels
from textscore.functions.text import extract_tags, extract_words
from textscore.functions.times import day_of
from textscore.operators.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from textscore.operators.frames import (
    share_of_group,
    top_k_per_group,
    with_column_evaluated_once,
)
from textscore.operators.model import Model, labels_by_version, predict
from textscore.operators.terms import Analyzer, term_totals


def _net_sentiment(total_col: str) -> Column:
    return F.try_divide(F.col("n_positive") - F.col("n_negative"), total_col).alias(
        "net_sentiment"
    )


def _aggregate_sentiment(predictions: DataFrame, *group_cols: str) -> DataFrame:
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("predicted") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("predicted") == NEGATIVE).alias("n_negative"),
    )
    return counts.select("*", _net_sentiment("n_messages"))


def daily_sentiment_by_source(flat_messages: DataFrame) -> DataFrame:
    """Aggregate volume, scoring coverage and stored sentiment of flattened messages by day and source."""
    sentiment = F.col("sentiment")
    counts = flat_messages.groupBy(
        day_of("ingested_at").alias("ingest_day"), "source"
    ).agg(
        F.count("*").alias("n_messages"),
        F.count(sentiment).alias("n_scored"),
        *[
            F.count_if(sentiment == label.upper()).alias(f"n_{label.lower()}")
            for label in (POSITIVE, NEGATIVE, NEUTRAL)
        ],
        F.avg(F.when(sentiment.isNotNull(), F.col("score"))).alias("mean_score"),
    )
    return counts.select(*counts.columns[:-1], _net_sentiment("n_scored"), "mean_score")


def sentiment_by_tag(texts: DataFrame, model: Model) -> DataFrame:
    """Aggregate predicted sentiment by hashtag and mention. Texts without ``#`` or ``@`` are dropped before scoring."""
    text = F.col("text")
    predictions = predict(texts.filter(text.contains("#") | text.contains("@")), model)
    return _aggregate_sentiment(
        predictions.select("predicted", F.explode(extract_tags(text)).alias("tag")),
        "tag",
    )


def sentiment_by_entity(texts: DataFrame, posts: DataFrame, model: Model) -> DataFrame:
    """Aggregate predicted sentiment by day and mentioned ``entity``, using the entities in the labelled posts.

    A text mentions an entity if it contains the name from ``_with_short_names`` as consecutive words. Mentions are
    aggregated before the join to entities, so common words and popular brands do not cause skew.
    """
    names = materialize(
        _with_short_names(posts.select("entity").distinct(), model.analyzer)
    )
    n_names, ngram_sizes = names.agg(
        F.count("*"), F.collect_set(F.size(F.split("name", " ")))
    ).first()

    def build_ngrams(size: Column) -> Column:
        return F.transform(
            "words", lambda _, i: F.array_join(F.slice("words", i + 1, size), " ")
        )

    distinct_ngrams = F.array_distinct(
        F.flatten(F.transform(F.lit(ngram_sizes).cast("array<int>"), build_ngrams))
    )
    mentions = with_column_evaluated_once(
        predict(texts, model), "words", extract_words("text")
    ).select(
        day_of("ingested_at").alias("ingest_day"),
        "predicted",
        F.explode(distinct_ngrams).alias("name"),
    )
    if n_names <= MAX_BROADCAST_ROWS:
        mentions = mentions.join(
            broadcast_if_small(names, n_names), "name", "left_semi"
        )
    daily = _aggregate_sentiment(mentions, "ingest_day", "name")
    return daily.join(broadcast_if_small(names, n_names), "name").select(
        "ingest_day", "entity", *daily.columns[2:]
    )


def _with_short_names(entities: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add the ``name`` used to match each entity in texts: its first word, e.g. "Acme" for "Acme, Ltd".

    Falls back to the full name if the first word is a stop word, also starts another name, or is followed by a number.
    """
    tokenized = entities.select(
        "entity", extract_words("entity").alias("words")
    ).withColumn("head", F.get("words", 0))
    is_unique = (F.min("words") == F.max("words")).alias("is_unique")
    has_number = F.array_join(F.slice("words", 2, F.size("words")), "").rlike(r"\p{N}")
    use_first_word = F.col("is_unique") & analyzer.is_term("head") & ~has_number
    name = F.when(use_first_word, F.col("head")).otherwise(F.array_join("words", " "))
    return tokenized.join(tokenized.groupBy("head").agg(is_unique), "head").select(
        "entity", name.alias("name")
    )


def label_shifts(
    texts: DataFrame, models: Mapping[int, Model], current: int
) -> DataFrame:
    """Cross-tabulate the labels of every other model version against the ``current`` version on the same texts.

    Shows how switching models would affect live traffic, which has no ground truth labels.
    """
    predictions = labels_by_version(texts, models, current).filter(
        F.col("model_version") != current
    )
    counts = predictions.groupBy("model_version", "label", "current_label").agg(
        F.count("*").alias("n_messages")
    )
    return counts.withColumn(
        "share_of_label", share_of_group("n_messages", "model_version", "label")
    )


def explain_predictions(texts: DataFrame, model: Model, n_terms: int = 3) -> DataFrame:
    """Return the terms that contribute most to the predicted label's margin for each ``id``."""
    top_terms = model.evidence.strongest_terms(
        predict(texts, model), "best_class", n_terms, "id", "predicted"
    )
    sentiment = F.col("predicted").alias("sentiment")
    return top_terms.select(
        "id", "rank_no", sentiment, "term", "term_count", "contribution"
    )


def influential_terms(texts: DataFrame, model: Model, n_terms: int = 25) -> DataFrame:
    """Return the top terms per predicted label, ranked by total margin contribution across texts with that label."""
    totals = term_totals(model.analyzer.with_terms(predict(texts, model)), "best_class")
    contributions = totals.join(model.joinable_terms(), "term").select(
        decode_labels(F.col("best_class"), model.labels).alias("sentiment"),
        "term",
        F.col("doc_count").alias("n_messages"),
        (F.col("total_count") * F.col("idf") * F.get("weights", "best_class")).alias(
            "total_contribution"
        ),
    )
    top_terms = top_k_per_group(
        contributions, ["sentiment"], [F.desc("total_contribution"), "term"], n_terms
    )
    return top_terms.select(
        "sentiment", "rank_no", "term", "n_messages", "total_contribution"
    )
