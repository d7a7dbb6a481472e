"""Hot-key salting for skewed joins."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.operators.bounded import broadcast_if_small
from textscore.operators.frames import parallelism, create_small_df

SALT_COL = "salt"

_MAX_SAMPLE_FRACTION = 0.02
_SAMPLES_PER_BUCKET = 1000
_BUCKETS_PER_TASK = 4


def sample_for_salting(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Sample rows for hot-key detection. Call this before expensive transformations so they run only on the sample.

    Pass ``n_rows`` if it is known or cheap to count. The sample size then scales with the cluster instead of the data.
    """
    target_size = _SAMPLES_PER_BUCKET * _BUCKETS_PER_TASK * parallelism(df.sparkSession)
    return df.sample(min(_MAX_SAMPLE_FRACTION, target_size / (n_rows or 1)), seed=0)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of an integer join ``key``, each with its number of salt buckets.

    Join ``split(df)`` with ``copied(lookup)`` on the key and ``SALT_COL``. Only hot keys are replicated, and the result
    matches the unsalted join regardless of which keys are treated as hot.
    """

    key: str
    n_pieces: Mapping[int | None, int] = field(default_factory=dict)

    @classmethod
    def among(cls, sample: DataFrame, key: str) -> Self:
        """Detect the keys, including null, that exceed a quarter of the sample's average row count per task."""
        n_buckets = _BUCKETS_PER_TASK * parallelism(sample.sparkSession)
        counts = sample.rollup(key).agg(
            F.count("*").alias("n"), F.grouping(key).alias("is_total")
        )
        # The grand total sorts first, and fewer than n_buckets keys can each exceed 1 / n_buckets of it.
        top_counts = counts.orderBy(F.desc("is_total"), F.desc("n")).take(n_buckets)
        salts_per_key = {
            row[key]: math.ceil(row.n * n_buckets / top_counts[0].n)
            for row in top_counts[1:]
        }
        return cls(key, {value: n for value, n in salts_per_key.items() if n > 1})

    def split(self, df: DataFrame, *salt_by: str) -> DataFrame:
        """Salt each row by hashing the ``salt_by`` columns, so the salt is deterministic across task retries."""
        return self._with_pieces(df).withColumn(
            SALT_COL, F.pmod(F.hash(*salt_by), SALT_COL)
        )

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_pieces(lookup).withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), F.col(SALT_COL) - 1))
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        if not self.n_pieces:
            return df.withColumn(SALT_COL, F.lit(1))
        salt_counts = create_small_df(
            df.sparkSession,
            list(self.n_pieces.items()),
            f"hot_key bigint, {SALT_COL} int",
        )
        is_hot = F.col(self.key).eqNullSafe(F.col("hot_key"))
        return (
            df.join(broadcast_if_small(salt_counts, len(self.n_pieces)), is_hot, "left")
            .drop("hot_key")
            .fillna({SALT_COL: 1})
        )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on a key of any type, salting hot keys (including null) with a hash of the ``salt_by`` columns."""
    df, lookup = (side.withColumn("key_hash", F.xxhash64(key)) for side in (df, lookup))
    hot_keys = HotKeys.among(sample_for_salting(df), "key_hash")
    return (
        hot_keys.split(df, *salt_by)
        .join(hot_keys.copied(lookup), [key, "key_hash", SALT_COL], how)
        .drop("key_hash", SALT_COL)
    )
