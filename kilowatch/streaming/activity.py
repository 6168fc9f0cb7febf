"""Streaming aggregations: load profiles, sessions and hourly counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.fields import MAX_DELAY
from kilowatch.functions import times
from kilowatch.operators.profiles import load_profiles
from kilowatch.sources.messages import decode
from kilowatch.storage.layers import LayeredTable
from kilowatch.storage.tables import read_table, replace_partitions
from kilowatch.streaming.runner import start_foreach_batch, state_partition_settings

SESSION_GAP = timedelta(minutes=5)

_SESSION_COUNTS = ("messages", "malformed", "late")
_SESSIONS_SCHEMA = (
    "meter_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in _SESSION_COUNTS)
)

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of about 0.8%.
_SKETCH_BITS = 14
_SKETCHES_SCHEMA = (
    "hour_start timestamp_ntz, messages bigint, meters binary, readings binary"
)

# State keyed only by calendar bucket has low cardinality, and each state partition adds a commit.
_CALENDAR_PARTITIONS = 32


def start_load_profiles(
    readings: DataFrame, output: str, checkpoint: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update the three load profiles from running sums, reading the input only once.

    Readings without a timestamp are assigned to bucket -1.
    """

    def write_profiles(profiles: DataFrame, _: int) -> None:
        replace_partitions(profiles.repartition(1), output, "profile")

    profiles = load_profiles(readings).fillna({"bucket": -1})
    settings = state_partition_settings(readings.sparkSession, _CALENDAR_PARTITIONS)
    return start_foreach_batch(
        profiles, write_profiles, checkpoint, interval, "complete", settings
    )


def read_load_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the profiles written by `start_load_profiles`."""
    schema = "profile string, bucket int, row_count bigint, load_values bigint, avg_load_kw double"
    return read_table(spark, output, schema)


def _merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge each meter's session fragments that overlap or are at most `SESSION_GAP` apart.

    Map-side partial aggregation avoids shuffling a high-volume meter's individual messages.
    """
    duration = F.col("last_at") - F.col("first_at") + F.lit(SESSION_GAP)
    gap_duration = F.make_interval(secs=duration.cast("decimal(18, 6)"))
    return (
        fragments.groupBy("meter_id", F.session_window("first_at", gap_duration))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in _SESSION_COUNTS),
        )
        .drop("session_window")
    )


def _sessions_table(output: str) -> LayeredTable:
    return LayeredTable(output, _SESSIONS_SCHEMA, _merge_sessions, "meter_id")


def start_sessions(
    messages: DataFrame, output: str, checkpoint: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Sessionize each meter's messages, splitting on gaps longer than `SESSION_GAP`.

    Each batch writes its own sessions, which are merged with those from other batches. There is no
    watermark, so a message is counted no matter how far its shard lags.
    """
    is_late = F.col("received_at") - F.col("read_at") > F.lit(MAX_DELAY)
    fragments = decode(messages.filter("meter_id IS NOT NULL"), features=()).select(
        "meter_id",
        F.col("received_at").alias("first_at"),
        F.col("received_at").alias("last_at"),
        F.lit(1).alias("messages"),
        F.when(F.col("well_formed"), 0).otherwise(1).alias("malformed"),
        F.when(is_late, 1).otherwise(0).alias("late"),
    )
    return start_foreach_batch(
        fragments, _sessions_table(output).add, checkpoint, interval
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions written by `start_sessions`, including those still open."""
    return _sessions_table(output).read(spark)


def _build_hourly_sketches(messages: DataFrame) -> DataFrame:
    hour_start = times.time_bucket_start(
        times.time_bucket_index(F.col("received_at"), times.HOUR), times.HOUR
    )
    has_key = F.expr("meter_id IS NOT NULL AND read_at IS NOT NULL")
    reading_hash = F.when(has_key, F.xxhash64("meter_id", "read_at"))
    return (
        decode(messages, features=())
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("meter_id", _SKETCH_BITS).alias("meters"),
            F.hll_sketch_agg(reading_hash, _SKETCH_BITS).alias("readings"),
        )
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("hour_start").agg(
        F.sum("messages").alias("messages"),
        F.hll_union_agg("meters").alias("meters"),
        F.hll_union_agg("readings").alias("readings"),
    )


def _estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "hour_start",
        "messages",
        F.hll_sketch_estimate("meters").alias("approx_meters"),
        F.hll_sketch_estimate("readings").alias("approx_readings"),
    )


def hourly_reporting(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct meters and readings per clock hour of `received_at`."""
    return _estimate_distinct_counts(_build_hourly_sketches(messages))


def _sketches_table(output: str) -> LayeredTable:
    return LayeredTable(output, _SKETCHES_SCHEMA, _merge_sketches, "hour_start")


def start_reporting_counts(
    messages: DataFrame, output: str, checkpoint: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update the `hourly_reporting` counts.

    Each batch writes two HLL sketches per hour it covers, regardless of message volume, and these
    are merged with the sketches from other batches. Batch replays are idempotent.
    """
    sketches = _sketches_table(output)

    def write_sketches(batch: DataFrame, batch_id: int) -> None:
        sketches.add(_build_hourly_sketches(batch), batch_id)

    return start_foreach_batch(messages, write_sketches, checkpoint, interval)


def read_reporting_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly counts maintained by `start_reporting_counts`."""
    return _estimate_distinct_counts(_sketches_table(output).read(spark))
