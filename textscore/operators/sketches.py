"""Approximate aggregations using mergeable sketches. Each task shuffles a few kilobytes per group instead of its rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.functions.times import day_of
from textscore.operators.terms import Analyzer, term_occurrences

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch of this size has a count error below 0.011% of all occurrences.
_MAX_TRACKED_ITEMS = 20_000
_MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so that empty strings are counted."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def _explode_words(texts: DataFrame, analyzer: Analyzer, *keep_cols: str) -> DataFrame:
    return term_occurrences(analyzer.analyze(texts), *keep_cols).filter(
        F.col("term") != ""
    )


def distinct_terms_by_day(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the exact term count per day, with approximate daily and cumulative distinct counts."""
    daily_sketches = (
        _explode_words(
            texts.withColumn("ingest_day", day_of("ingested_at")),
            analyzer,
            "ingest_day",
        )
        .groupBy("ingest_day")
        .agg(
            F.count("*").alias("n_occurrences"),
            distinct_sketch(F.col("term")).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("ingest_day"))
    return daily_sketches.select(
        "ingest_day",
        "n_occurrences",
        F.hll_sketch_estimate("sketch").alias("distinct_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def frequent_terms(
    texts: DataFrame, analyzer: Analyzer, min_share: float = 0.001
) -> DataFrame:
    """Return every term with a relative frequency of at least ``min_share``, and none below ``min_share / 2``.

    Per-task sketches are merged in two stages so that no single task has to read them all.
    """
    if min_share * _MAX_TRACKED_ITEMS < 20:
        raise ValueError(
            f"min_share must be at least {20 / _MAX_TRACKED_ITEMS}; count rarer terms exactly."
        )
    threshold = 0.75 * min_share
    partial_sketches = (
        _explode_words(texts, analyzer)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Combining zero sketches raises an error. Group by a constant key so that empty input yields no groups.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    items = merged.select(
        "n_total",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")),
    )
    return items.filter(F.col("count") >= threshold * F.col("n_total")).select(
        F.col("item").alias("term"), F.col("count").alias("estimated_count"), "n_total"
    )


def _approx_quantiles(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build quantile aggregates that share one sketch. Each is an observed value within ``rank_error`` of the exact rank."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), int(2 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def confidence_quantiles(scores: DataFrame) -> DataFrame:
    """Return the score count and approximate p10, p50 and p90 scores per day and label."""
    return scores.groupBy(day_of("logged_at").alias("log_day"), "sentiment").agg(
        F.count("*").alias("n_scores"),
        *_approx_quantiles(
            "score", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, rank_error=0.01
        ),
    )


def latency_percentiles(latencies: DataFrame) -> DataFrame:
    """Return daily event and response counts with approximate p50, p95 and p99 scoring latency."""
    return latencies.groupBy(day_of("published_at").alias("log_day")).agg(
        F.count("*").alias("n_events"),
        F.count("latency_ms").alias("n_answered"),
        *_approx_quantiles(
            "latency_ms",
            {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
            rank_error=0.002,
        ),
    )
