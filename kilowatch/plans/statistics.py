"""Descriptive statistics of readings, fleet-wide or per meter. Missing values are excluded."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kilowatch.fields import (
    ALERT_THRESHOLD_KW,
    LABEL,
    LOAD_FACTORS,
    MEASURES,
    NUMERIC_COLUMNS,
)
from kilowatch.functions.expressions import sql_double
from kilowatch.functions.numbers import all_finite, nullify_non_finite
from kilowatch.functions.statistics import pearson, pooled_statistics
from kilowatch.operators.cleaning import CAP_SIGMAS
from kilowatch.operators.moments import Moments, collect_moments
from kilowatch.operators.ranks import average_ranks
from kilowatch.operators.reshape import aggregate_per_column, posexplode_columns
from kilowatch.session import create_small_df
from kilowatch.sources.archive import drop_incomplete_rows
from kilowatch.storage.scratch import checkpointed

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def load_correlations(
    readings: DataFrame, keys: Sequence[str] = (), factors: Sequence[str] = LOAD_FACTORS
) -> DataFrame:
    """Compute the correlation of each `factor` with `power_kw`, grouped by `keys`.

    `r_present` uses the `pairs` where both values are present; `r_zero_filled` uses all `row_count`
    rows, treating missing values as 0.
    """
    aggregates = [
        F.count("*").alias("row_count"),
        F.expr("count(power_kw, value) AS pairs"),
        pearson("power_kw", "value").alias("r_present"),
        pearson("power_kw", "value", nulls_as_zero=True).alias("r_zero_filled"),
    ]
    loads_df = nullify_non_finite(readings, ["power_kw"])
    correlations_df = aggregate_per_column(
        loads_df, factors, aggregates, keys, beside=["power_kw"]
    )
    return correlations_df.withColumnRenamed("column_name", "factor").fillna(
        0, ["row_count", "pairs"]
    )


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of columns, using complete rows."""
    complete_df = drop_incomplete_rows(readings)
    value_moments = collect_moments(complete_df, NUMERIC_COLUMNS)
    ranked_df = average_ranks(complete_df, NUMERIC_COLUMNS, "reading_id")
    rank_moments = collect_moments(ranked_df, NUMERIC_COLUMNS, F.col("copies"))

    def get_corr(moments: Moments | None, i: int, j: int) -> float | None:
        value = moments.correlation[i, j] if moments else math.nan
        return None if math.isnan(value) else float(value)

    rows = (
        (
            col_a,
            col_b,
            value_moments.rows if value_moments else 0,
            get_corr(value_moments, i, j),
            get_corr(rank_moments, i, j),
        )
        for (i, col_a), (j, col_b) in combinations(enumerate(NUMERIC_COLUMNS), 2)
    )
    schema = "column_a string, column_b string, row_count bigint, pearson double, spearman double"
    return create_small_df(readings.sparkSession, rows, schema)


def column_quantiles(
    readings: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Compute approximate percentiles using one mergeable sketch per column."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregates = [
        F.count("value").alias("present_values"),
        F.approx_percentile("value", probabilities, _SKETCH_ACCURACY).alias("found"),
    ]
    return (
        aggregate_per_column(readings, columns, aggregates)
        .fillna(0, ["present_values"])
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .selectExpr("column_name", "pct", "present_values", "found[position] AS value")
    )


def suggest_thresholds(readings: DataFrame, min_rows: int = 30) -> DataFrame:
    """Suggest per-meter warning and alert thresholds: the approximate 95th and 99th load percentiles."""
    thresholds = F.approx_percentile(LABEL, [0.95, 0.99], _SKETCH_ACCURACY)
    return (
        readings.filter(F.col("meter_id").isNotNull() & all_finite([LABEL]))
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("row_count"),
            F.avg((F.col(LABEL) > ALERT_THRESHOLD_KW).cast("double")).alias(
                "share_above_default"
            ),
            thresholds[0].alias("warn_kw"),
            thresholds[1].alias("alert_kw"),
        )
        .filter(F.col("row_count") >= min_rows)
    )


def _limit_aggregates() -> list[Column]:
    """Build aggregates for the count, mean, stddev, range and three-sigma limits, weighted by `count`."""
    total_count, mean, stddev = pooled_statistics(
        F.col("count"), F.col("value"), F.lit(0.0)
    )
    min_value = F.min("value")
    max_value = F.max("value")
    mean = F.when(min_value < max_value, mean).otherwise(min_value)
    stddev = F.when(min_value < max_value, stddev).otherwise(0.0)
    return [
        total_count.alias("kept"),
        mean.alias("mean"),
        stddev.alias("stddev"),
        min_value.alias("least"),
        max_value.alias("greatest"),
        (mean - CAP_SIGMAS * stddev).alias("low"),
        (mean + CAP_SIGMAS * stddev).alias("high"),
    ]


def _within_range_sql(ranges: Mapping[int, tuple[float, float]]) -> str:
    """Build a SQL predicate that checks `value` against the range for its `position` (null if none)."""
    entries = (
        f"{position}, array({sql_double(low)}, {sql_double(high)})"
        for position, (low, high) in ranges.items()
    )
    bounds = f"map({', '.join(entries)})[position]"
    return f"value >= {bounds}[0] AND value <= {bounds}[1]"


def fit_iterative_limits(
    readings: DataFrame,
    columns: Sequence[str] = (*MEASURES, LABEL),
    max_iterations: int = 20,
) -> DataFrame:
    """Fit three-sigma limits by iterative sigma clipping, so that spikes cannot inflate them.

    Outliers are removed and the limits refitted until none remain or `max_iterations` is reached.
    The readings are scanned once to count each distinct value; iterations read only those counts.
    """
    values_df = posexplode_columns(readings, columns).filter("value IS NOT NULL")
    counts_df = checkpointed(values_df.groupBy("position", "value").count())
    aggregates = _limit_aggregates()

    def collect_stats(ranges: Mapping[int, tuple[float, float]]) -> dict[int, Row]:
        stats_df = (
            counts_df.filter(_within_range_sql(ranges))
            .groupBy("position")
            .agg(*aggregates)
        )
        return {row.position: row for row in stats_df.collect()}

    initial_stats = collect_stats(
        dict.fromkeys(range(len(columns)), (-math.inf, math.inf))
    )
    current_stats, iteration_counts = dict(initial_stats), Counter()
    for _ in range(max_iterations):
        clipped_ranges = {
            position: (max(stats.low, stats.least), min(stats.high, stats.greatest))
            for position, stats in current_stats.items()
            if stats.least < stats.low or stats.greatest > stats.high
        }
        if not clipped_ranges:
            break
        iteration_counts.update(clipped_ranges.keys())
        current_stats |= collect_stats(clipped_ranges)

    def build_row(position: int, name: str) -> tuple:
        if (stats := current_stats.get(position)) is None:
            return name, 0, 0, 0, None, None, None, None
        counts = (
            iteration_counts[position],
            stats.kept,
            initial_stats[position].kept - stats.kept,
        )
        return name, *counts, stats.mean, stats.stddev, stats.low, stats.high

    schema = (
        "column_name string, rounds int, kept_values bigint, removed_values bigint, "
        "mean double, stddev double, low double, high double"
    )
    return create_small_df(
        readings.sparkSession,
        (build_row(*entry) for entry in enumerate(columns)),
        schema,
    )
