"""Average load by hour of day, weekday and month, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.numbers import finite_or_null
from kilowatch.functions.times import calendar_buckets
from kilowatch.operators.reshape import unpivot_values

PROFILES = ("hour", "weekday", "month")


def load_profiles(readings: DataFrame, profiles: Sequence[str] = PROFILES) -> DataFrame:
    """Return one row per `profile` and observed `bucket` of `read_at`, in a single aggregation.

    `row_count` counts all rows, `load_values` counts the finite `power_kw` values, and
    `avg_load_kw` is their mean. Rows with a null timestamp go into the null bucket.
    """
    buckets = calendar_buckets(F.col("read_at"))
    loads = readings.select("read_at", finite_or_null("power_kw").alias("load"))
    return (
        unpivot_values(
            loads, {name: buckets[name] for name in profiles}, "profile", "bucket"
        )
        .groupBy("profile", "bucket")
        .agg(
            F.count("*").alias("row_count"),
            F.count("load").alias("load_values"),
            F.avg("load").alias("avg_load_kw"),
        )
    )


def load_profile(readings: DataFrame, profile: str) -> DataFrame:
    """Compute one of the `PROFILES`, sorted by bucket, with the bucket column named after it."""
    profile_df = load_profiles(readings, [profile]).drop("profile")
    return profile_df.withColumnRenamed("bucket", profile).orderBy(profile)
