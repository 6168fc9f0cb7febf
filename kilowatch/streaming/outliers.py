"""Streaming outlier detection based on each meter's historical readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.functions.expressions import sql_double
from kilowatch.functions.numbers import nullify_non_finite
from kilowatch.functions.statistics import pooled_statistics
from kilowatch.operators.cleaning import CAP_SIGMAS
from kilowatch.operators.lookup import BROADCAST_BYTES, KEY_ROWS, Lookup
from kilowatch.sources.messages import decode_well_formed
from kilowatch.storage.tables import read_table
from kilowatch.streaming.runner import start_foreach_batch, write_batch_once

MONITORED_COLUMNS = ("voltage_v", "current_a", "power_kw", "volt_fluct_pct")
MIN_HISTORY = 30


def _summary_stats(name: str) -> Column:
    """Aggregate a column's non-null values into statistics that can be pooled across meters."""
    return F.expr(
        f"""struct(count({name}) AS rows, avg({name}) AS mean, var_pop({name}) AS variance,
                   min({name}) AS least, max({name}) AS greatest) AS {name}_history"""
    )


def _limits(
    count: Column, mean: Column, stddev: Column, has_variance: Column
) -> Column:
    """Return the three-sigma `low` and `high` limits, or null if values are too few or constant."""
    low = mean - CAP_SIGMAS * stddev
    high = mean + CAP_SIGMAS * stddev
    return F.when(
        (count >= MIN_HISTORY) & has_variance,
        F.struct(low.alias("low"), high.alias("high")),
    )


def _fleet_limits(meter_stats: DataFrame) -> Column:
    """Compute fleet-wide limits and return them as a literal map lookup on `column_name`."""
    stack_args = ", ".join(f"'{name}', {name}_history" for name in MONITORED_COLUMNS)
    pooled_stats = pooled_statistics(
        F.col("own.rows"), F.col("own.mean"), F.col("own.variance")
    )
    limits_by_column = dict(
        meter_stats.selectExpr(
            f"stack({len(MONITORED_COLUMNS)}, {stack_args}) AS (column_name, own)"
        )
        .filter("own.rows > 0")
        .groupBy("column_name")
        .agg(_limits(*pooled_stats, F.min("own.least") < F.max("own.greatest")))
        .collect()
    )

    def map_entry_sql(name: str) -> str:
        low, high = map(sql_double, limits_by_column.get(name) or (None, None))
        return f"'{name}', struct({low} AS low, {high} AS high)"

    return F.expr(
        f"map({', '.join(map(map_entry_sql, MONITORED_COLUMNS))})[column_name]"
    )


class HistoryLimits:
    """Three-sigma limits per meter. The history is read once, so later data never changes them."""

    def __init__(
        self, history: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> None:
        by_meter = nullify_non_finite(history, MONITORED_COLUMNS).groupBy("meter_id")
        meter_stats = by_meter.agg(
            F.count("*").alias(KEY_ROWS), *map(_summary_stats, MONITORED_COLUMNS)
        )
        self._per_meter = Lookup(meter_stats, ["meter_id"], broadcast_bytes)
        self._fleet = _fleet_limits(self._per_meter.table)

    def outliers(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and monitored column whose value is outside its limits.

        `basis` is `meter` for per-meter limits, or `fleet` if the meter's history is insufficient.
        """
        decoded = decode_well_formed(messages, MONITORED_COLUMNS).select(
            "message_id", "meter_id", *MONITORED_COLUMNS
        )
        stack_args = ", ".join(
            f"'{name}', {name}, {name}_history" for name in MONITORED_COLUMNS
        )
        stddev = F.expr("sqrt(try_divide(own.variance * own.rows, own.rows - 1))")
        has_variance = F.expr("own.least < own.greatest")
        meter_limits = _limits(
            F.col("own.rows"), F.col("own.mean"), stddev, has_variance
        )
        return (
            self._per_meter.for_other_rows(messages)
            .join_to(decoded)
            .selectExpr(
                "*",
                f"stack({len(MONITORED_COLUMNS)}, {stack_args}) AS (column_name, value, own)",
            )
            .withColumn("own_limits", meter_limits)
            .withColumn("limits", F.coalesce("own_limits", self._fleet))
            .withColumn("basis", F.expr("IF(own_limits IS NULL, 'fleet', 'meter')"))
            .select(
                "message_id", "column_name", "meter_id", "value", "limits.*", "basis"
            )
            .filter("value < low OR value > high")
        )


def start_outlier_detection(
    messages: DataFrame,
    limits: HistoryLimits,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append the outliers of a stream to a Parquet table, exactly once."""

    def write_outliers(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(limits.outliers(batch), output, batch_id, "parquet")

    return start_foreach_batch(messages, write_outliers, checkpoint, interval)


def read_outliers(spark: SparkSession, output: str) -> DataFrame:
    """Read the outliers written by `start_outlier_detection`."""
    schema = (
        "message_id bigint, column_name string, meter_id bigint, value double, "
        "low double, high double, basis string"
    )
    return read_table(spark, output, schema)
