from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kilowatch.functions import csv_text, numbers, times
from kilowatch.functions.statistics import pearson, pooled_statistics, sample_stddev
from kilowatch.session import create_small_df

# This local time does not exist in New York, the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def assert_maps(spark, data_type, expression, expected):
    df = create_small_df(spark, ([value] for value in expected), f"x {data_type}")
    assert [row[0] for row in df.select(expression).collect()] == list(
        expected.values()
    )


def test_only_valid_timestamps_are_parsed(spark):
    valid = {
        "2024-03-10T02:30:00": DST_GAP_TIME,
        "  2024-03-10 02:30:00.5 ": DST_GAP_TIME + timedelta(seconds=0.5),
        "2024-03-10T02:30:00.000001Z": DST_GAP_TIME + timedelta(microseconds=1),
        "2024-03-10T20:30:00+18:00": DST_GAP_TIME,
        "2024-03-10T02:00:00-00:30": DST_GAP_TIME,
        "1500-02-28T00:00:00": datetime(1500, 2, 28),
    }
    invalid = [
        None,
        "",
        "2024-03-10",
        "2024-03-10T02:30",
        "2024-3-10T02:30:00",
        "1710037800",
    ]
    invalid += ["2023-02-29T00:00:00", "2024-03-10T24:00:00", "2024-03-10T23:59:60"]
    invalid += ["0000-01-01T00:00:00", "2024-03-10t02:30:00", "2024-03-10  02:30:00"]
    suffixes = [".", ".1234567", "z", "+18:01", "+05:60", "+0530", " Z", "\n", "\t"]
    invalid += ["2024-03-10T02:30:00" + suffix for suffix in suffixes]
    assert_maps(
        spark, "string", times.parse_time(F.col("x")), valid | dict.fromkeys(invalid)
    )


def test_timestamps_are_formatted_with_zero_or_six_fractional_digits(spark):
    expected = {
        DST_GAP_TIME: "2024-03-10T02:30:00",
        DST_GAP_TIME + timedelta(seconds=0.12): "2024-03-10T02:30:00.120000",
        None: None,
    }
    assert_maps(spark, "timestamp_ntz", times.format_iso_time(F.col("x")), expected)


def test_timestamps_are_floored_to_bucket_start(spark):
    bucket_start = times.time_bucket_start(
        times.time_bucket_index(F.col("x"), times.HOUR), times.HOUR
    )
    expected = {
        DST_GAP_TIME: datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3): datetime(2024, 3, 10, 3),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
    }
    assert_maps(spark, "timestamp_ntz", bucket_start, expected)


def test_weeks_begin_on_sunday(spark):
    buckets = F.array(*times.calendar_buckets(F.col("x")).values())
    assert_maps(spark, "timestamp_ntz", buckets, {DST_GAP_TIME: [2, 1, 3]})


def test_format_fixed_point_rounds_half_away_from_zero(spark):
    expected = {
        1.0005: "1.001",
        -2.0015: "-2.002",
        -1e-4: "-0.000",
        -0.0: "0.000",
        None: "",
    }
    expected |= {12345678.9: "12345678.900", 9.9995: "10.000"}
    assert_maps(spark, "double", numbers.format_fixed_point(F.col("x"), 3), expected)


def test_split_fields_preserves_quoted_commas_and_strips_enclosing_quotes(spark):
    expected = {
        "": [],
        ",": ["", ""],
        "a, b ,": ["a", " b ", ""],
        '"4,5","",x,': ["4,5", "", "x", ""],
        '"say ""hi""",5" pipe': ['say "hi"', '5" pipe'],
    }
    assert_maps(spark, "string", csv_text.split_fields(F.col("x")), expected)


def test_first_line_ends_at_lf_or_crlf(spark):
    expected = {"a\r\nb": "a", "a\nb": "a", "a\rb": "a\rb", "\na": "", "": ""}
    assert_maps(spark, "string", csv_text.first_line(F.col("x")), expected)


def test_parse_decimal_accepts_only_finite_decimals(spark):
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1d",
        "1f",
        "0x1p3",
        "4,5",
        "\t1",
    ]
    invalid += [
        "1 2",
        "- 1",
        "+-1",
        "1-",
        "1.2.3",
        "..5",
        "1e1.5",
        "1ee1",
        ".",
        "1e",
        "٣",
    ]
    expected = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E2": 100.0} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, "string", csv_text.parse_decimal("x"), expected)


def test_parse_integer_accepts_only_32_bit_integers(spark):
    expected = {
        " +1 ": 1,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
    }
    assert_maps(spark, "string", csv_text.parse_integer("x"), expected)


def test_correlation_skips_nulls_or_treats_them_as_zero(spark):
    df = create_small_df(
        spark, zip([1, 2, 3, 4], [2, None, 5, 9]), "a double, b double"
    )
    actual = df.agg(pearson("a", "b"), pearson("a", "b", nulls_as_zero=True)).first()
    assert tuple(actual) == pytest.approx((0.9631231, 0.8571946))


def test_pooled_statistics_are_numerically_stable_for_large_means(spark):
    df = spark.range(1000).selectExpr(
        "bigint(sqrt(id)) AS part", "1e9 + sin(id / 9) AS x"
    )
    stats_df = df.groupBy("part").agg(F.count("*"), F.avg("x"), F.var_pop("x"))
    actual = stats_df.agg(
        *pooled_statistics(*(stats_df[index] for index in (1, 2, 3)))
    ).first()
    expected = df.agg(F.count("*"), F.avg("x"), F.stddev_samp("x")).first()
    assert tuple(actual) == pytest.approx(tuple(expected), rel=1e-5)


def test_constant_column_has_null_correlation_and_zero_stddev(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("double(id) AS a", "0.1D AS b")
    correlation, stddev = df.agg(pearson("a", "b"), sample_stddev("b")).first()
    assert correlation is None
    assert stddev == 0.0
