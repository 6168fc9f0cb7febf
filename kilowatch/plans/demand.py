"""Demand analytics: weekly profiles, energy and cost, peaks, fault rates and meter clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.fields import READING_INTERVAL
from kilowatch.functions.numbers import all_finite
from kilowatch.functions.times import (
    HOUR,
    month_start,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from kilowatch.models import kmeans
from kilowatch.operators.sequences import with_end_time
from kilowatch.sources.archive import get_latest_readings, without_repeats
from kilowatch.storage.scratch import checkpointed

BAND_WIDTHS = {"power_kw": 2, "temperature_c": 5, "volt_fluct_pct": 1}

_HOURS_PER_DAY = 24


def _valid_load_readings(readings: DataFrame) -> DataFrame:
    keyed_readings = readings.filter("meter_id IS NOT NULL AND read_at IS NOT NULL")
    return keyed_readings.filter(all_finite(["power_kw"]))


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute mean, min and max power per meter and `hour` index from latest reading versions."""
    return (
        get_latest_readings(readings, ["power_kw"])
        .filter(all_finite(["power_kw"]))
        .groupBy("meter_id", time_bucket_index(F.col("read_at"), HOUR).alias("hour"))
        .agg(
            F.avg("power_kw").alias("load"),
            F.min("power_kw").alias("least"),
            F.max("power_kw").alias("greatest"),
        )
    )


def weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean and peak power by weekday and hour.

    `relative_load` is the ratio of that mean to the meter's overall mean.
    """
    meter_window = Window.partitionBy("meter_id")
    overall_mean = F.sum("total").over(meter_window) / F.sum("row_count").over(
        meter_window
    )
    return (
        _valid_load_readings(readings)
        .withColumns(
            {"weekday": F.dayofweek("read_at"), "hour_of_day": F.hour("read_at")}
        )
        .groupBy("meter_id", "weekday", "hour_of_day")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("power_kw").alias("avg_load_kw"),
            F.max("power_kw").alias("peak_load_kw"),
            F.sum("power_kw").alias("total"),
        )
        .withColumn("overall", overall_mean)
        .withColumn(
            "relative_load", F.expr("IF(overall > 0, avg_load_kw / overall, NULL)")
        )
        .drop("total", "overall")
    )


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute daily energy, renewable generation, grid import and cost per meter.

    The latest version of each reading applies until the meter's next reading, capped at one
    logging interval, and is attributed entirely to the day on which it was taken.
    """
    input_columns = ["power_kw", "solar_kw", "wind_kw", "grid_kw", "price_usd_kwh"]
    latest = get_latest_readings(readings, input_columns)
    return (
        with_end_time(latest, ["meter_id"], "read_at", READING_INTERVAL, "until")
        .filter(all_finite(input_columns))
        .withColumn("hours", seconds_between(F.col("read_at"), F.col("until")) / 3600)
        .groupBy("meter_id", F.col("read_at").cast("date").alias("read_date"))
        .agg(
            F.expr("sum(hours) AS covered_hours"),
            F.expr("sum(hours * power_kw) AS energy_kwh"),
            F.expr("sum(hours * (solar_kw + wind_kw)) AS renewable_kwh"),
            F.expr("sum(hours * grid_kw) AS grid_kwh"),
            F.expr("sum(hours * grid_kw * price_usd_kwh) AS cost_usd"),
        )
    )


def monthly_peaks(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's `top_n` hours by fleet demand, the sum of per-meter mean power."""
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("demand_kw"), "hour")
    return (
        hourly_loads(readings)
        .groupBy("hour")
        .agg(
            F.sum("load").alias("demand_kw"),
            F.count("*").alias("meters"),
            F.max("load").alias("largest_meter_kw"),
        )
        .withColumn("hour_start", time_bucket_start(F.col("hour"), HOUR))
        .withColumn("month_start", month_start(F.col("hour_start")))
        .withColumn("peak_rank", F.row_number().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
        .select(
            "month_start",
            "peak_rank",
            "hour_start",
            "demand_kw",
            "meters",
            "largest_meter_kw",
        )
    )


def fault_rates(readings: DataFrame) -> DataFrame:
    """Compute overload and fault rates over deduplicated readings, binned by each factor."""
    stack_args = ", ".join(
        f"'{name}', {name}, {width}D" for name, width in BAND_WIDTHS.items()
    )
    # The remainder is exact for doubles of any magnitude, whereas `floor` casts to bigint.
    band_start = F.expr("value - value % width - IF(value % width < 0, width, 0)")
    return (
        without_repeats(readings)
        .selectExpr(
            "*", f"stack({len(BAND_WIDTHS)}, {stack_args}) AS (factor, value, width)"
        )
        .filter(all_finite(["value"]))
        .groupBy("factor", band_start.alias("band_start"))
        .agg(
            F.count("*").alias("readings"),
            F.expr("avg(double(overload != 0)) AS overload_rate"),
            F.expr("avg(double(transformer_fault != 0)) AS fault_rate"),
        )
    )


def daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's 24-hour load profile, normalized by the average of its hourly means.

    Meters with a missing hour or a non-positive average are excluded.
    """
    return (
        _valid_load_readings(readings)
        .groupBy("meter_id", F.hour("read_at").alias("hour"))
        .agg(F.avg("power_kw").alias("load"))
        .groupBy("meter_id")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, load))).load AS loads"),
            F.avg("load").alias("level"),
        )
        .filter(f"size(loads) = {_HOURS_PER_DAY} AND level > 0")
        .selectExpr("meter_id", "transform(loads, load -> load / level) AS shape")
    )


def cluster_daily_shapes(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster meters into site types by running k-means on their `daily_shapes`."""
    shapes = checkpointed(daily_shapes(readings))
    return kmeans.assign_clusters(
        shapes, "meter_id", "shape", _HOURS_PER_DAY, num_clusters
    )
