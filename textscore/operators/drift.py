"""Data drift metrics: how well a model's text cleaning and vocabulary still fit incoming messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.folders import materialize
from textscore.functions import text as cleaning
from textscore.functions.times import day_of
from textscore.operators.frames import top_k
from textscore.operators.model import Model, predict
from textscore.operators.term_lookup import TermVectors
from textscore.operators.terms import Analyzer, term_totals, with_letters

_CLEANING_RULES = {
    "lowered": cleaning.lowercase,
    "links": cleaning.strip_urls,
    "mentions": cleaning.strip_mentions,
    "non_letters": cleaning.strip_non_letters,
    "respaced": cleaning.collapse_whitespace,
}


def _with_ingest_day(texts: DataFrame) -> DataFrame:
    return texts.withColumn("ingest_day", day_of("ingested_at"))


def _n_words() -> Column:
    return F.size(F.array_remove("terms", ""))


def cleaning_loss(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count the texts changed by each cleaning rule and the texts left without words, per ``source``."""
    current_col, change_counts = "text", []
    for output_col, rule in _CLEANING_RULES.items():
        texts = texts.withColumn(output_col, rule(current_col))
        change_counts.append(
            F.count_if(F.col(output_col) != F.col(current_col)).alias(f"n_{output_col}")
        )
        current_col = output_col
    return (
        analyzer.with_terms(texts.withColumn("letters", F.col(current_col)))
        .groupBy("source")
        .agg(
            F.count("*").alias("n_messages"),
            *change_counts,
            F.sum(F.length("text")).alias("chars_before"),
            F.sum(F.length(current_col)).alias("chars_after"),
            F.count_if(_n_words() == 0).alias("n_wordless"),
        )
    )


def vocabulary_coverage(texts: DataFrame, model: Model) -> DataFrame:
    """Return the out-of-vocabulary rate and the number of texts with no in-vocabulary word, per day."""
    indicators = model.terms.filter(F.col("term") != "").select(
        "term", F.array(F.lit(1.0)).alias("vector")
    )
    counts = TermVectors(indicators, 1, model.analyzer).with_sums(
        model.analyzer.analyze(_with_ingest_day(texts)), "known"
    )
    n_known = F.col("known")[0].cast("bigint")
    daily = counts.groupBy("ingest_day").agg(
        F.count("*").alias("n_messages"),
        F.sum(_n_words()).alias("n_terms"),
        (F.sum(_n_words()) - F.sum(n_known)).alias("n_unknown"),
        F.count_if(n_known == 0).alias("n_blind"),
    )
    return daily.select(
        *daily.columns[:-1],
        F.try_divide("n_unknown", "n_terms").alias("unknown_share"),
        "n_blind",
    )


def top_unknown_terms(texts: DataFrame, model: Model, n_terms: int = 200) -> DataFrame:
    """Return the top out-of-vocabulary terms by document frequency, with the time each was first seen."""
    term_stats = term_totals(
        model.analyzer.analyze(texts), first_of="ingested_at"
    ).select(
        "term",
        F.col("doc_count").alias("n_messages"),
        F.col("total_count").alias("n_occurrences"),
        F.col("ingested_at").alias("first_seen"),
    )
    unknown = term_stats.filter(F.col("term") != "").join(
        model.terms.select("term"), "term", "left_anti"
    )
    ranked = top_k(unknown, [F.desc("n_messages"), "term"], n_terms)
    return ranked.select("term", "rank_no", "n_messages", "n_occurrences", "first_seen")


def daily_drift(texts: DataFrame, baseline: DataFrame, model: Model) -> DataFrame:
    """Measure the daily drift of the term and predicted label distributions from the prepared ``baseline`` posts.

    ``term_divergence`` is the Jensen-Shannon divergence of the term distributions, in bits, and ``label_distance`` is
    the total variation distance of the label distributions. In both, a baseline item missing from a day contributes
    half its probability. Only the items present on a day need comparing, which avoids a cross join with the baseline.
    """
    is_label = F.col("is_label")
    is_baseline = F.col("ingest_day").isNull()
    counts = materialize(_item_counts(texts, baseline, model))
    totals = counts.groupBy("ingest_day", "is_label").agg(F.sum("n").alias("total"))
    baseline_totals = dict(
        totals.filter(is_baseline).select("is_label", "total").collect()
    )
    baseline_total = F.when(is_label, baseline_totals.get(True)).otherwise(
        baseline_totals.get(False)
    )
    expected = counts.filter(is_baseline).select(
        "is_label", "item", (F.col("n") / baseline_total).alias("expected")
    )
    joined = counts.join(totals, ["ingest_day", "is_label"]).join(
        expected, ["is_label", "item"], "left"
    )

    p = F.col("n") / F.col("total")
    q = F.coalesce("expected", F.lit(0.0))
    js_contribution = p * F.log2(2 * p / (p + q)) + F.when(
        q > 0, q * F.log2(2 * q / (p + q))
    ).otherwise(0.0)

    def aggregate_distance(for_labels: bool, contribution: Column) -> Column:
        value = (
            F.sum(
                F.when(
                    (is_label == for_labels) & baseline_total.isNotNull(),
                    contribution - q,
                )
            )
            + 1
        ) / 2
        return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)

    return joined.groupBy("ingest_day").agg(
        F.sum(F.when(is_label, F.col("n"))).alias("n_messages"),
        aggregate_distance(False, js_contribution).alias("term_divergence"),
        aggregate_distance(True, F.abs(p - q)).alias("label_distance"),
    )


def _item_counts(texts: DataFrame, baseline: DataFrame, model: Model) -> DataFrame:
    """Count label and term occurrences per day in a single pass. Baseline rows have a null ``ingest_day``."""
    daily = predict(_with_ingest_day(texts), model).select(
        "ingest_day", F.col("predicted").alias("label"), "letters"
    )
    expected = with_letters(baseline).select(F.col("target").alias("label"), "letters")
    combined = model.analyzer.with_terms(
        daily.unionByName(expected, allowMissingColumns=True)
    )
    items = combined.select(
        "ingest_day",
        F.posexplode(F.concat(F.array("label"), "terms")).alias("place", "item"),
    )
    return items.groupBy(
        "ingest_day", (F.col("place") == 0).alias("is_label"), "item"
    ).agg(F.count("*").alias("n"))
