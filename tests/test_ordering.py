"""Tests for sliced windows, ID assignment, salting and key ranges on skewed data."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from textscore.operators.frames import create_small_df
from textscore.operators.key_ranges import MAX_RANGES, BatchKeys
from textscore.operators.ordering import SlicedRows, assign_ids, with_unique_ids
from textscore.operators.salting import SALT_COL, HotKeys, sample_for_salting


def create_skewed_df(spark, n_rows):
    """Create a DataFrame in which about half the rows have key 7 and most of those share a timestamp."""
    rng = random.Random(n_rows)
    rows = [
        (
            rng.choice([7, rng.randrange(40)]),
            datetime(2026, 3, 8, 2, 30)
            + timedelta(microseconds=rng.choice([5, 5, rng.randrange(2000)])),
            number,
            rng.choice([None, None, rng.randrange(10**6)]),
        )
        for number in rng.sample(range(n_rows), n_rows)
    ]
    return create_small_df(
        spark, rows, "key bigint, time timestamp_ntz, number int, value int"
    )


@pytest.mark.parametrize("n_rows", [0, 1, 16, 17, 5000])
def test_sliced_windows_match_native_windows(spark, n_rows):
    skewed_df = create_skewed_df(spark, n_rows)
    lookup_df = spark.range(5, 30).selectExpr("id AS key", "-id AS name")
    sliced = SlicedRows.of(
        skewed_df, ["key"], ["time", "number"], carry=["value"]
    ).join(lookup_df)
    actual_df = (
        sliced.with_row_number("place")
        .with_previous("value")
        .with_least_ahead("least", F.col("value"))
        .to_frame()
    )
    window = Window.partitionBy("key").orderBy("time", "number")
    expected_df = skewed_df.join(lookup_df, "key").select(
        "*",
        F.row_number().over(window),
        F.lag("value").over(window),
        F.min("value").over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_hot_key_is_split_into_small_slices(spark):
    sliced = SlicedRows.of(create_skewed_df(spark, 5000), ["key"], ["time", "number"])
    assert (
        sliced.rows.groupBy("key", "slice_no").count().agg(F.max("count")).first()[0]
        < 500
    )


def test_ids_are_consecutive_regardless_of_partitioning(spark):
    skewed_df = create_skewed_df(spark, 2000)
    expected_order = [
        row.number
        for row in sorted(skewed_df.collect(), key=lambda row: (row.time, row.number))
    ]
    for partitioned_df in (skewed_df.coalesce(1), skewed_df.repartition(5, "number")):
        ids = dict(
            assign_ids(partitioned_df, ["time", "number"], above=2**40)
            .select("number", "id")
            .collect()
        )
        assert [ids[number] for number in expected_order] == list(
            range(2**40 + 1, 2**40 + 2001)
        )


@pytest.mark.parametrize("n_partitions", [1, 300])
def test_unique_ids_stay_small(spark, n_partitions):
    ids = [
        row.number
        for row in with_unique_ids(
            spark.range(0, 900, 1, n_partitions), "number", 41
        ).collect()
    ]
    assert len(set(ids)) == 900 and 41 < min(ids) and max(ids) < 2**20


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_splits_hot_keys_limits_replication_and_preserves_results(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END"
    skewed_df = spark.range(60_000).selectExpr("id AS n", f"{key_expr} AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS name")
    hot_keys = HotKeys.among(sample_for_salting(skewed_df), "key")
    salted_df = hot_keys.split(skewed_df, "n")
    replicated_df = hot_keys.copied(lookup_df)
    assert (
        set(hot_keys.n_pieces) == {7, -1, None}
        and replicated_df.count() == 30_000 + hot_keys.n_pieces[7] - 1
    )
    assert (
        salted_df.groupBy("key", SALT_COL).count().agg(F.max("count")).first()[0] < 3000
    )
    joined_df = salted_df.join(replicated_df, ["key", SALT_COL], how).drop(SALT_COL)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_salting_sample_does_not_grow_with_input_size(spark):
    sample_sizes = []
    for n_rows in (30_000_000, 120_000_000):
        sample_df = sample_for_salting(spark.range(n_rows), n_rows).selectExpr(
            "IF(id % 3 = 0, 7, id) AS key"
        )
        assert set(HotKeys.among(sample_df, "key").n_pieces) == {7}
        sample_sizes.append(sample_df.count())
    assert sample_sizes[1] == pytest.approx(sample_sizes[0], rel=0.1)


def test_batch_keys_are_covered_by_bounded_number_of_tight_ranges(spark):
    keys = [
        None,
        -(2**63),
        -5,
        0,
        7,
        7,
        *range(10**9, 10**9 + 50),
        *[10**power for power in range(2, 8)],
        2**63 - 1,
    ]
    batch_keys = BatchKeys.of(
        create_small_df(spark, [(key,) for key in keys], "id bigint"), "id"
    )
    assert (
        len(batch_keys.ranges) == MAX_RANGES
        and (10**9, 10**9 + 49) in batch_keys.ranges
        and batch_keys.n_rows == len(keys) - 1
    )
    assert all(
        any(low <= key <= high for low, high in batch_keys.ranges) for key in keys[1:]
    )
    assert sorted(
        row.id for row in batch_keys.rows_of(spark.range(-10, 200)).collect()
    ) == [-5, 0, 7, 100]
