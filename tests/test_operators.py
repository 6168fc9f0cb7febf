"""Check that the skew-safe operators match their naive, single-task equivalents."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kilowatch.functions.times import time_literal
from kilowatch.operators import latest, moments, ranks, sequences
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.operators.split import is_held_out
from kilowatch.session import session_settings, create_small_df
from tests.support.compare import assert_rows, to_tuples
from tests.support.rows import at

QUARTER_HOUR = timedelta(minutes=15)


@pytest.fixture(scope="module")
def series(spark):
    """Return a time series skewed towards key 1, with unique timestamps per key."""
    rng = Random(0)
    rows = [
        (key, at(minute), rng.choice([None, *range(20)]))
        for key, count in {1: 400, 2: 40, 3: 1}.items()
        for minute in rng.sample(range(-2000, 2000), count)
    ]
    return create_small_df(
        spark, rows, "key bigint, time timestamp_ntz, value bigint"
    ).repartition(3)


def test_keep_last_and_keep_first_order_nulls_first(spark):
    rows = [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, None, "d")]
    df = create_small_df(spark, rows, "key int, place int, text string")
    assert_rows(latest.keep_last(df, ["key"], ["place"]), [rows[1], rows[3]])
    assert_rows(latest.keep_first(df, ["key"], ["place"]), [rows[0], rows[3]])


@pytest.mark.parametrize("limit", [1, 50])
def test_latest_per_key_matches_row_number_window(series, limit):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("time")))
    expected = series.withColumn("rank", rank).where(F.col("rank") <= limit)
    assert_rows(
        latest.get_latest_per_key(series, ["key"], ["time"], limit), to_tuples(expected)
    )


@pytest.mark.parametrize("cut", ["by the hour", "balanced"])
def test_running_aggregates_span_segment_boundaries(series, cut):
    if cut == "balanced":
        segmented = sequences.with_balanced_segments(series, ["key"], ["time"])
    else:
        segmented = sequences.with_time_segments(series, "time", timedelta(hours=1))
    assert segmented.where("key = 1").select("segment").distinct().count() > 1

    key_window = Window.partitionBy("key").orderBy("time")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following = key_window.rowsBetween(1, Window.unboundedFollowing)
    segmented_window = sequences.SegmentedWindow(["key"], ["time"])
    for running_agg, expected_col in [
        (segmented_window.max_before, F.max("value").over(preceding)),
        (segmented_window.min_after, F.min("value").over(following)),
        (
            segmented_window.sum_before,
            F.coalesce(F.sum("value").over(preceding), F.lit(0)),
        ),
    ]:
        actual = running_agg(segmented, F.col("value"), "result").select(
            "key", "time", "result"
        )
        assert_rows(actual, to_tuples(series.select("key", "time", expected_col)))


@pytest.fixture(params=[3, 40])
def segments(spark, request):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(request.param)}):
        yield request.param


def test_end_time_is_next_timestamp_capped_at_max_duration(series, segments):
    next_time = F.lead("time").over(Window.partitionBy("key").orderBy("time"))
    expected = series.withColumn(
        "until", F.least(next_time, F.col("time") + F.lit(QUARTER_HOUR))
    )
    actual = sequences.with_end_time(series, ["key"], "time", QUARTER_HOUR, "until")
    assert_rows(actual, to_tuples(expected))


def test_as_of_join_matches_latest_row_within_tolerance(spark, series, segments):
    left_rows = [(key, at(minute)) for key in (1, 2, 4) for minute in range(-200, 200)]
    right_rows = to_tuples(series)

    def find_match(key, time):
        matches = [
            (t, v)
            for k, t, v in right_rows
            if k == key and time - QUARTER_HOUR <= t <= time
        ]
        return max(matches)[1] if matches else None

    left_df = create_small_df(spark, left_rows, "key bigint, time timestamp_ntz")
    actual = sequences.join_as_of(left_df, series, ["key"], "time", QUARTER_HOUR)
    assert_rows(actual, [(*row, find_match(*row)) for row in left_rows])


def test_single_key_burst_is_distributed_across_tasks(spark, segments):
    time = F.lit(timedelta(microseconds=1)) * F.col("id") + time_literal(at(0))
    burst_df = spark.range(4000).select(F.lit(1).alias("key"), time.alias("time"))
    right_df = create_small_df(
        spark, [(1, at(0), 7)], "key int, time timestamp_ntz, value int"
    )
    segmented = sequences.with_balanced_segments(burst_df, ["key"], ["time"])
    assert (
        max(Counter(segmented.select("segment").collect()).values())
        < 2 * 4000 / segments
    )

    intervals = sequences.with_end_time(
        burst_df, ["key"], "time", QUARTER_HOUR, "until"
    )
    duration_counts = intervals.groupBy(F.expr("until - time")).count()
    assert_rows(duration_counts, [(timedelta(microseconds=1), 3999), (QUARTER_HOUR, 1)])
    joined = sequences.join_as_of(burst_df, right_df, ["key"], "time", QUARTER_HOUR)
    assert_rows(joined.groupBy("value").count(), [(7, 4000)])


def test_large_lookup_uses_shuffle_join_and_splits_hot_keys(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, 1, IF(id < 2900, NULL, id)) AS key"
    )
    per_key = df.groupBy("key").agg(
        F.count("*").alias(KEY_ROWS), F.sum("id").alias("total")
    )
    lookup = Lookup(per_key, ["key"], broadcast_bytes=100, rows_per_task=50)
    joined = lookup.join_to(df)
    assert not lookup.is_small
    assert_rows(joined, to_tuples(df.join(per_key.drop(KEY_ROWS), "key", "left")))
    rows = joined.select("key", "total", F.spark_partition_id().alias("task")).collect()
    for hot_key in (1, None):
        assert len({row.task for row in rows if row.key == hot_key}) > 1


def test_large_lookup_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 3000, 1, 12).selectExpr("sign(id + 1) AS key")
    per_key = df.groupBy("key").agg(
        F.count("*").alias(KEY_ROWS), F.sum("key").alias("total")
    )
    joined = Lookup(per_key, ["key"], broadcast_bytes=0, rows_per_task=50).join_to(df)
    partition_sizes = Counter(joined.select("total", F.spark_partition_id()).collect())
    assert partition_sizes.total() == 3000 and len(partition_sizes) > 1


def test_large_lookup_splits_hot_keys_of_another_dataframe(spark):
    per_key = spark.range(10).selectExpr(
        "id AS key", f"1L AS {KEY_ROWS}", "id * 2 AS double_key"
    )
    other_df = spark.range(3000).selectExpr("id", "IF(id < 2990, 7, id) AS key")
    lookup = Lookup(
        per_key, ["key"], broadcast_bytes=0, rows_per_task=50
    ).for_other_rows(other_df)
    joined = lookup.join_to(other_df)
    assert_rows(joined, to_tuples(other_df.join(per_key.drop(KEY_ROWS), "key", "left")))
    rows = joined.select("double_key", F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows if row.double_key == 14}) > 1


def test_lookup_rejects_variable_width_columns(spark):
    with pytest.raises(TypeError, match="no fixed size"):
        Lookup(spark.range(1).selectExpr("id", f"1 AS {KEY_ROWS}", "'text'"), ["id"])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_tied_values_get_average_rank(spark, broadcast_bytes):
    rng = Random(1)
    rows = [(i, rng.choice([0.0, -0.0, 1.0]), rng.random()) for i in range(100)]
    pdf = pd.DataFrame(rows + rows[:1] * 50, columns=["id", "a", "b"])
    df = create_small_df(spark, rows + rows[:1] * 50, "id bigint, a double, b double")
    expected = pdf[["a", "b"]].rank()
    assert_rows(
        ranks.average_ranks(df, ["a", "b"], "id", broadcast_bytes),
        [(i, 1 if i else 51, *expected.iloc[i].tolist()) for i in range(100)],
    )


def test_exact_percentiles_use_nearest_rank(series):
    non_null_df = series.where("value IS NOT NULL")
    groups = (
        non_null_df.groupBy("key").agg(F.sort_array(F.collect_list("value"))).collect()
    )
    percents = {"low": 1, "median": 50, "high": 95, "top": 100}
    assert_rows(
        ranks.exact_percentiles(non_null_df, ["key"], "value", percents),
        [
            (k, *(v[math.ceil(p * len(v) / 100) - 1] for p in percents.values()))
            for k, v in groups
        ],
    )


@pytest.fixture(scope="module")
def far_from_zero(spark):
    """Return values that cause catastrophic cancellation in a naive sum-of-squares variance."""
    return spark.range(0, 1000, 1, 5).selectExpr(
        "IF(id < 900, 0, id % 7) AS key",
        "1e9 + sin(id) AS a",
        "cos(id) AS b",
        "1 + id % 3 AS w",
    )


def test_weighted_moments_are_accurate_and_deterministic(far_from_zero):
    pdf = far_from_zero.toPandas()
    first = moments.collect_moments(far_from_zero, ["a", "b"], F.col("w"))
    second = moments.collect_moments(far_from_zero, ["a", "b"], F.col("w"))
    expected = np.cov(pdf[["a", "b"]].T, fweights=pdf.w, bias=True)
    assert (first.rows, first.weight) == (1000, pdf.w.sum())
    np.testing.assert_allclose(first.scatter / first.weight, expected, atol=1e-7)
    assert first.pack() == second.pack()


def test_moments_per_key_are_merged_across_tasks(far_from_zero):
    actual = moments.map_moments(
        far_from_zero,
        ["b"],
        "key",
        lambda key, stats: [(key, stats.rows, stats.deviation[0])],
        "key bigint, rows bigint, deviation double",
    )
    assert_rows(
        actual,
        to_tuples(far_from_zero.groupBy("key").agg(F.count("*"), F.stddev_pop("b"))),
    )


def test_holdout_split_depends_only_on_key_and_seed(spark):
    def get_holdout_ids(df, **options):
        return {row.id for row in df.where(is_held_out("id", **options)).collect()}

    holdout_ids = get_holdout_ids(spark.range(10_000))
    assert abs(len(holdout_ids) - 2000) < 150
    assert get_holdout_ids(spark.range(5000).repartition(7)) == {
        i for i in holdout_ids if i < 5000
    }
    assert get_holdout_ids(spark.range(10_000), seed=1) != holdout_ids
