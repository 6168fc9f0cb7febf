"""Archive maintenance: upserting corrections and detecting gaps and anomalous readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.fields import NUMERIC_COLUMNS, READING_INTERVAL
from kilowatch.functions.numbers import all_finite, nullify_non_finite
from kilowatch.functions.statistics import pooled_statistics
from kilowatch.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    format_period,
    time_bucket_index,
)
from kilowatch.operators.cleaning import CAP_SIGMAS
from kilowatch.operators.latest import keep_last
from kilowatch.sources.archive import (
    LOAD_ORDER,
    READING_KEY,
    get_latest_readings,
    without_repeats,
)
from kilowatch.sources.tables import READINGS_SCHEMA
from kilowatch.storage.scratch import checkpointed
from kilowatch.storage.tables import append_table, filter_new_rows, read_table
from kilowatch.storage.upsert import upsert

_MERGED_COLUMNS = (
    *READING_KEY,
    "reading_id",
    "loaded_at",
    "versions",
    *NUMERIC_COLUMNS,
)


def upsert_readings(batch: DataFrame, folder: str, period: str = "month") -> None:
    """Upsert a batch of readings into `folder`, keeping the latest version of each reading.

    `readings` holds the latest versions. `ids` records every version seen, so version counts stay
    correct when a batch is replayed. `quarantine` holds rows with a null meter ID or timestamp.
    Batches may arrive in any order, and an interrupted upsert is safe to rerun. Only partitions
    affected by the batch are rewritten, so a folder must always use the same `period`.
    """
    has_key = F.expr("meter_id IS NOT NULL AND read_at IS NOT NULL")
    quarantine = f"{folder}/quarantine"
    invalid_rows = without_repeats(batch.filter(~has_key))
    append_table(filter_new_rows(invalid_rows, quarantine, "reading_id"), quarantine)

    valid_rows = batch.filter(has_key).withColumn(
        "period", format_period(F.col("read_at"), period)
    )
    new_ids = valid_rows.select(*READING_KEY, "reading_id", "period")
    ids = upsert(new_ids, f"{folder}/ids", "period", lambda df: df.distinct())
    version_counts = ids.groupBy(*READING_KEY).agg(F.count("*").alias("versions"))

    def keep_latest_versions(df: DataFrame) -> DataFrame:
        latest = keep_last(df.drop("versions"), READING_KEY, LOAD_ORDER)
        return latest.join(version_counts, list(READING_KEY)).select(df.columns)

    updates = nullify_non_finite(valid_rows, NUMERIC_COLUMNS).withColumn(
        "versions", F.expr("1L")
    )
    upsert(updates, f"{folder}/readings", "period", keep_latest_versions)


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `upsert_readings`, with one row per meter and timestamp."""
    schema = f"{READINGS_SCHEMA}, versions bigint, period string"
    return read_table(spark, f"{folder}/readings", schema).select(*_MERGED_COLUMNS)


def power_balance(readings: DataFrame, tolerance_kw: str = "0.01") -> DataFrame:
    """Reconcile derived power and grid supply with the reported values of each distinct reading.

    Power is volts * amperes / 1000, rounded to three decimal places. Grid supply is power minus
    solar and wind, floored at zero and rounded to two places. Decimal arithmetic keeps rounding
    ties and the tolerance check exact.
    """

    def to_decimal(name: str) -> Column:
        return F.expr(f"IF(abs({name}) < 1e9, CAST({name} AS decimal(16, 6)), NULL)")

    input_columns = (
        "voltage_v",
        "current_a",
        "power_kw",
        "solar_kw",
        "wind_kw",
        "grid_kw",
    )
    return (
        without_repeats(readings)
        .withColumns({name: to_decimal(name) for name in input_columns})
        .withColumn(
            "power", F.expr("CAST(voltage_v * current_a * 0.001 AS decimal(20, 3))")
        )
        .withColumn("shortfall", F.expr("power - solar_kw - wind_kw"))
        .withColumn("grid", F.expr("round(IF(shortfall < 0, 0, shortfall), 2)"))
        .selectExpr(
            "reading_id",
            "meter_id",
            "double(power) AS derived_power_kw",
            "double(grid) AS derived_grid_kw",
            f"abs(power_kw - power) <= {tolerance_kw} AS power_agrees",
            f"abs(grid_kw - grid) <= {tolerance_kw} AS grid_agrees",
        )
    )


def reading_gaps(
    readings: DataFrame, interval: timedelta = READING_INTERVAL
) -> DataFrame:
    """Find each meter's gaps longer than `interval` and count the missing readings in each.

    Such a gap cannot fit inside one interval, so readings are pre-aggregated to the first and last
    timestamp per interval. This bounds each meter's window sort by time span, not by row count.
    """
    slots = (
        readings.filter("meter_id IS NOT NULL AND read_at IS NOT NULL")
        .groupBy(
            "meter_id", time_bucket_index(F.col("read_at"), interval).alias("slot")
        )
        .agg(F.min("read_at").alias("gap_end"), F.max("read_at").alias("last_at"))
    )
    gap_start = F.lag("last_at").over(Window.partitionBy("meter_id").orderBy("slot"))
    return (
        slots.withColumn("gap_start", gap_start)
        .withColumn("silence", micros_between(F.col("gap_start"), F.col("gap_end")))
        .withColumn("missed_slots", F.expr(f"(silence - 1) div {to_micros(interval)}"))
        .filter("missed_slots > 0")
        .select("meter_id", "gap_start", "gap_end", "missed_slots")
    )


def trailing_anomalies(
    readings: DataFrame, hours: int = 24, min_values: int = 20
) -> DataFrame:
    """Return readings whose power is more than three sigma from their meter's trailing mean.

    Uses the latest version of each reading. Baselines cover the preceding `hours` clock hours and
    are pooled from hourly aggregates, so each window partition has one row per hour regardless of
    reporting frequency. Only hours whose min or max is an outlier are joined back to the readings.
    """
    power_readings = checkpointed(
        get_latest_readings(readings, ["power_kw"])
        .filter(all_finite(["power_kw"]))
        .select("reading_id", "meter_id", "read_at", "power_kw")
        .withColumn("hour", time_bucket_index(F.col("read_at"), HOUR))
    )
    hourly_stats = power_readings.groupBy("meter_id", "hour").agg(
        F.count("*").alias("rows"),
        F.avg("power_kw").alias("mean"),
        F.var_pop("power_kw").alias("variance"),
        F.min("power_kw").alias("least"),
        F.max("power_kw").alias("greatest"),
    )
    window = Window.partitionBy("meter_id").orderBy("hour").rangeBetween(-hours, -1)
    baseline_columns = ("baseline_count", "baseline_mean", "baseline_stddev")
    baseline = pooled_statistics(
        F.col("rows"), F.col("mean"), F.col("variance"), window
    )
    has_variance = F.min("least").over(window) < F.max("greatest").over(window)

    def z_score(column: str) -> Column:
        return F.expr(f"try_divide({column} - baseline_mean, baseline_stddev)")

    outlier_hours = (
        hourly_stats.withColumns(
            dict(zip(baseline_columns, baseline), varies=has_variance)
        )
        .filter(f"varies AND baseline_count >= {min_values}")
        .filter((z_score("least") < -CAP_SIGMAS) | (z_score("greatest") > CAP_SIGMAS))
    )
    return (
        power_readings.join(outlier_hours, ["meter_id", "hour"])
        .select("reading_id", "meter_id", "read_at", "power_kw", *baseline_columns)
        .withColumn("z", z_score("power_kw"))
        .filter(F.abs("z") > CAP_SIGMAS)
    )
