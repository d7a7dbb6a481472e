"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark aggregates token counts per cell (combination of column values). Iterative proportional fitting (raking) fits that
table to all target marginals, giving each cell a probability. Each document is then sampled at its cell's probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.folders import create_scratch_folder, materialize
from textscore.llm.rows import get_unused_column_name
from textscore.llm.tasks import with_text_columns
from textscore.llm.words import Words
from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import create_small_df

# Target token shares for each column's values, given as a mapping or as a DataFrame of ``value`` and ``share`` with one
# row per value. Shares that sum to more than 1 are scaled down. Unlisted values are treated as null, which gets the
# unallocated remainder in addition to any explicit share of its own.
type Targets = Mapping[str, Mapping[str, float] | DataFrame]

MAX_LOCAL_CELLS = 1_000_000

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9
_KEYWORD_LETTERS = 7


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture with the sampling ``probability`` of each of the ``n_cells`` cells, keyed by ``_keys``.

    ``largest_gap`` is the maximum difference between a target share and its expected share; 0 if all can be met.
    """

    targets: Targets
    probabilities: DataFrame
    n_cells: int
    largest_gap: float


@dataclass(frozen=True)
class _TargetShares:
    """A column's target shares, summing to 1: listed values are in ``named``, and ``rest`` covers all others."""

    named: DataFrame
    rest: float
    n_values: int


def with_tokens_and_topic(
    docs: DataFrame, n_topics: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``topic``, for corpora that do not provide them.

    Tokens are words. The topic is a rough proxy: the hash bucket of the text's most frequent long word, with ties
    broken by lowest hash. Null texts and texts without a long word get a null topic. All rows are preserved.
    """
    return with_text_columns(
        docs,
        text_col,
        partial(_profile_texts, n_topics=n_topics),
        "n_tokens bigint, topic int",
    )


def _profile_texts(texts: pa.Array, n_topics: int) -> dict:
    words = Words.of(pc.ascii_lower(texts))
    hashes, hash_indices = np.unique(words.vocabulary_hashes(), return_inverse=True)
    is_long = (
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes] >= _KEYWORD_LETTERS
    )
    pairs, counts = np.unique(
        words.rows[is_long] * len(hashes) + hash_indices[words.codes[is_long]],
        return_counts=True,
    )
    rows, ranks = np.divmod(pairs, len(hashes))
    best_scores = np.zeros(len(texts), np.int64)
    np.maximum.at(best_scores, rows, counts * len(hashes) - ranks)
    topics = (hashes[-best_scores % len(hashes)] % n_topics).astype(np.int32)
    return {"n_tokens": words.count(), "topic": pa.array(topics, mask=best_scores == 0)}


def compute_tempered_targets(
    docs: DataFrame,
    columns: Sequence[str],
    exponent: float = 0.5,
    tokens_col: str = "n_tokens",
) -> Targets:
    """Compute targets proportional to each value's token count raised to ``exponent``, upweighting rarer values.

    Every value with tokens, including null, gets its own share, regardless of the column's cardinality.
    """
    targets = {}
    for column in columns:
        totals_df = docs.groupBy(F.col(column).cast("string").alias("value")).agg(
            F.sum(_clamp_token_count(tokens_col)).alias("n")
        )
        weights_df = materialize(
            totals_df.filter("n > 0").select(
                "value", F.pow("n", exponent).alias("weight")
            )
        )
        total_weight = weights_df.agg(F.sum("weight")).first()[0] or 1
        targets[column] = weights_df.select(
            "value", (F.col("weight") / total_weight).alias("share")
        )
    return targets


def fit_mixture(
    docs: DataFrame,
    targets: Targets,
    keep_share: float = 0.5,
    tokens_col: str = "n_tokens",
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> Mixture:
    """Fit sampling probabilities that retain ``keep_share`` of all tokens in the target shares, in expectation.

    Sampling is without replacement, so a value with too few tokens is kept in full and the others cover the shortfall.
    Null and negative token counts are treated as 0, and duplicate rows are all counted. Up to ``max_local_cells`` cells
    are raked on the driver to avoid Spark jobs in every iteration. Larger tables are raked on the cluster, with the
    same result.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1.")
    keys = _keys(targets)
    shares = [
        _normalize_shares(docs.sparkSession, value_shares)
        for value_shares in targets.values()
    ]
    cells = docs.groupBy(*(key.alias(name) for name, key in keys.items()))
    cells = cells.agg(
        F.sum(_clamp_token_count(tokens_col)).cast("double").alias("tokens")
    )
    for dim, (key, target) in enumerate(zip(keys, shares)):
        value_shares = broadcast_if_small(
            target.named.toDF(f"value_{dim}", f"share_{dim}"), target.n_values
        )
        cells = cells.join(
            value_shares, F.col(key) == F.col(f"value_{dim}"), "left"
        ).fillna(target.rest, f"share_{dim}")
    cells = materialize(cells)
    n_cells = cells.count()
    raked_df = (_rake_in_memory if n_cells <= max_local_cells else _rake_with_joins)(
        cells, shares, keep_share
    )
    return Mixture(
        targets,
        raked_df.select(*keys, "probability"),
        n_cells,
        _compute_max_share_gap(raked_df, shares),
    )


def rake(
    tokens: np.ndarray,
    value_codes: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    keep_share: float,
) -> np.ndarray:
    """Run iterative proportional fitting with weights capped at 1.

    ``tokens`` and each array in ``value_codes`` have one entry per cell. Codes index into their dimension's ``shares``.
    """
    budget = keep_share * tokens.sum()
    weights = keep_share * np.all(
        [target[codes] > 0 for codes, target in zip(value_codes, shares)], axis=0
    )
    capacities = [
        np.bincount(codes, tokens * (weights > 0), len(target))
        for codes, target in zip(value_codes, shares)
    ]
    quotas = [
        _allocate_budget(target, capacity, budget)
        for target, capacity in zip(shares, capacities)
    ]
    for _ in range(_MAX_ITERATIONS):
        prev_probabilities = np.minimum(weights, 1)
        for codes, quota in zip(value_codes, quotas):
            expected_tokens = np.bincount(
                codes, tokens * np.minimum(weights, 1), len(quota)
            )
            factors = np.divide(
                quota,
                expected_tokens,
                out=np.ones(len(quota)),
                where=expected_tokens > _TOLERANCE,
            )
            weights = np.minimum(weights * factors[codes], 1 / _TOLERANCE)
        if np.allclose(
            np.minimum(weights, 1), prev_probabilities, rtol=0, atol=_TOLERANCE
        ):
            break
    return np.minimum(weights, 1)


def sample_mixture(
    docs: DataFrame, mixture: Mixture, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add or replace each row's sampling ``probability`` and ``sampled`` flag.

    Sampling uses a hash of the ID and seed, so it is deterministic across task retries. Rows with the same ID share one
    random value, as do all rows with a null ID. Cells not seen during fitting have probability 0. Rows are shuffled
    only if the probability table is too large to broadcast.
    """
    temp_col = get_unused_column_name(docs)
    lookup_df = broadcast_if_small(
        mixture.probabilities.select(F.struct("*").alias(temp_col)), mixture.n_cells
    )
    join_conditions = [
        key.eqNullSafe(F.col(temp_col)[field])
        for field, key in _keys(mixture.targets).items()
    ]
    joined_df = docs.join(lookup_df, join_conditions, "left")
    probability = F.coalesce(F.col(temp_col).probability, F.lit(0.0))
    random_value = (
        F.shiftrightunsigned(F.xxhash64(id_col, F.lit(f"mixture {seed}")), 11) / 2.0**53
    )
    return joined_df.withColumns(
        {"probability": probability, "sampled": random_value < probability}
    ).drop(temp_col)


def _clamp_token_count(tokens_col: str) -> Column:
    return F.greatest(F.col(tokens_col).cast("long"), F.lit(0))


def _keys(targets: Targets) -> dict[str, Column]:
    """Build the key columns that identify a row's cell. For targets given as a mapping, unlisted values become null."""

    def build_key(column: str) -> Column:
        value = F.col(column).cast("string")
        value_shares = targets[column]
        return (
            value
            if isinstance(value_shares, DataFrame)
            else F.when(value.isin([*map(str, value_shares)]), value)
        )

    return {f"key_{dim}": build_key(column) for dim, column in enumerate(targets)}


def _normalize_shares(
    spark: SparkSession, shares: Mapping[str, float] | DataFrame
) -> _TargetShares:
    if not isinstance(shares, DataFrame):
        rows = [
            (None if value is None else str(value), float(share))
            for value, share in shares.items()
        ]
        shares = create_small_df(spark, rows, "value string, share double")
    value = F.col("value").cast("string")
    share = F.col("share").cast("double")
    stats = shares.agg(
        F.count(value), F.min(share), F.sum(share), F.sum(F.when(value.isNull(), share))
    ).first()
    n_listed, min_share, total, null_share = (stat or 0 for stat in stats)
    if min_share < 0:
        raise ValueError("No target may be negative.")
    remainder = 1 - total if total < 1 - _TOLERANCE else 0
    scale = max(total, 1)
    listed_df = shares.filter(value.isNotNull()).select(
        value.alias("value"), (share / scale).alias("share")
    )
    return _TargetShares(listed_df, (null_share + remainder) / scale, n_listed + 1)


def _compute_max_share_gap(
    raked_df: DataFrame, shares: Sequence[_TargetShares]
) -> float:
    expected_tokens = F.col("tokens") * F.col("probability")
    total = raked_df.agg(F.sum(expected_tokens)).first()[0] or 1
    remainder_rows = [(dim, None, target.rest) for dim, target in enumerate(shares)]
    terms_df = create_small_df(
        raked_df.sparkSession,
        remainder_rows,
        "column_no int, value string, share double",
    )
    for dim, target in enumerate(shares):
        terms_df = terms_df.union(target.named.select(F.lit(dim), "value", "share"))
        terms_df = terms_df.union(
            raked_df.select(F.lit(dim), f"value_{dim}", -expected_tokens / total)
        )
    return (
        terms_df.groupBy("column_no", "value")
        .agg(F.sum("share").alias("gap"))
        .agg(F.max(F.abs("gap")))
        .first()[0]
    )


def _rake_in_memory(
    cells: DataFrame, shares: Sequence[_TargetShares], keep_share: float
) -> DataFrame:
    table = cells.toArrow()
    value_codes = []
    target_shares = []
    for dim in range(len(shares)):
        codes = (
            table[f"value_{dim}"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        value_codes.append(codes)
        target_shares.append(
            table[f"share_{dim}"].to_numpy()[np.unique(codes, return_index=True)[1]]
        )
    probabilities = rake(
        table["tokens"].to_numpy(), value_codes, target_shares, keep_share
    )
    table = table.append_column("probability", pa.array(probabilities, pa.float64()))
    return materialize(cells.sparkSession.createDataFrame(table))


def _rake_with_joins(
    cells: DataFrame, shares: Sequence[_TargetShares], keep_share: float
) -> DataFrame:
    """Run a distributed version of ``rake`` on a table of any size. Only scalars are collected to the driver."""
    spark = cells.sparkSession
    tokens = F.col("tokens")
    weight = F.col("weight")
    probability = F.least(weight, F.lit(1.0))
    capacity = F.sum(F.when(F.col("is_wanted"), tokens).otherwise(0))
    budget = keep_share * (cells.agg(F.sum(tokens)).first()[0] or 0)
    cells = cells.withColumn(
        "is_wanted",
        reduce(and_, (F.col(f"share_{dim}") > 0 for dim in range(len(shares)))),
    )
    cells = cells.withColumn("weight", F.col("is_wanted").cast("double") * keep_share)
    factors = []
    expected_tokens = F.sum(tokens * probability)
    for dim in range(len(shares)):
        share = F.max(f"share_{dim}")
        tokens_per_share = _compute_tokens_per_share(
            cells.groupBy(f"value_{dim}").agg(
                share.alias("share"), capacity.alias("supply")
            ),
            budget,
        )
        factors.append(
            F.when(
                expected_tokens > _TOLERANCE,
                F.least(share * tokens_per_share, capacity) / expected_tokens,
            ).otherwise(1)
        )
    scratch_dir = create_scratch_folder(spark)
    for iteration in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", probability)
        for dim, (target, factor) in enumerate(zip(shares, factors)):
            factors_df = cells.groupBy(F.col(f"value_{dim}").alias("value")).agg(
                factor.alias("factor")
            )
            cells = cells.join(
                broadcast_if_small(factors_df, target.n_values),
                F.expr(f"value_{dim} <=> value"),
            )
            cells = cells.withColumn(
                "weight", F.least(weight * F.col("factor"), F.lit(1 / _TOLERANCE))
            )
            cells = cells.drop("value", "factor")
        # Checkpoint to two alternating directories so neither the query plan nor scratch usage grows per iteration.
        path = (scratch_dir / f"weights-{iteration % 2}").path
        cells.write.parquet(path, mode="overwrite")
        cells = spark.read.schema(cells.schema).parquet(path)
        if cells.filter(F.abs(probability - F.col("before")) > _TOLERANCE).isEmpty():
            break
    return cells.withColumn("probability", probability)


def _compute_tokens_per_share(values_df: DataFrame, budget: float) -> float:
    """Compute the tokens allocated per unit of share, as the DataFrame counterpart of ``_allocate_budget``.

    A value's quota is its ``share`` times the result, capped at its available tokens (``supply``).
    """
    share = F.col("share")
    capacity = F.col("supply")
    tokens_per_share = 0.0
    values_df = materialize(values_df.filter(share > 0))
    prev_n_uncapped = None
    while True:
        is_uncapped = share * tokens_per_share <= capacity
        agg_exprs = (
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, share)),
            F.sum(F.when(is_uncapped, 0).otherwise(capacity)),
        )
        n_uncapped, uncapped_share, capped_tokens = values_df.agg(*agg_exprs).first()
        if n_uncapped in (0, prev_n_uncapped):
            return tokens_per_share
        tokens_per_share = max(
            tokens_per_share, (budget - capped_tokens) / uncapped_share
        )
        prev_n_uncapped = n_uncapped


def _allocate_budget(
    shares: np.ndarray, capacity: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by share, capping each value at its capacity and redistributing the excess."""
    quotas = np.zeros(len(shares))
    is_uncapped = shares > 0
    while is_uncapped.any():
        quotas[is_uncapped] = (
            (budget - quotas[~is_uncapped].sum())
            * shares[is_uncapped]
            / shares[is_uncapped].sum()
        )
        if not (exceeds_capacity := quotas > capacity).any():
            break
        quotas[exceeds_capacity], is_uncapped = (
            capacity[exceeds_capacity],
            is_uncapped & ~exceeds_capacity,
        )
    return quotas
