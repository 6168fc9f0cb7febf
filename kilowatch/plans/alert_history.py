"""Reconstruct historical overload alerts from the prediction files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.fields import ALERT_THRESHOLD_KW, REFRESH_INTERVAL
from kilowatch.functions.times import (
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from kilowatch.operators.sequences import (
    SegmentedWindow,
    with_balanced_segments,
    with_time_segments,
)
from kilowatch.plans.dashboard import alert_value
from kilowatch.plans.prediction_history import final_predictions
from kilowatch.sources.prediction_files import TIME_ORDER, data_files, timed_records

_POLLS_PER_SEGMENT = 10_000


def find_alert_episodes(
    files_df: DataFrame, threshold: float = ALERT_THRESHOLD_KW
) -> DataFrame:
    """Find each meter's runs of consecutive predictions above the threshold, with peak and end.

    All predictions in an episode are cleared by the same later prediction, so its timestamp
    serves as the grouping key. An ongoing episode has a null `cleared_at`.
    """
    loads = final_predictions(files_df).select(
        "meter_id", "read_at", alert_value().alias("load")
    )
    exceeds_threshold = F.col("load") > threshold
    clear_time = F.when(~exceeds_threshold, F.col("read_at"))
    keys, order = ["meter_id"], ["read_at"]
    return (
        SegmentedWindow(keys, order)
        .min_after(with_balanced_segments(loads, keys, order), clear_time, "cleared_at")
        .filter(exceeds_threshold)
        .groupBy("meter_id", "cleared_at")
        .agg(
            F.min("read_at").alias("started_at"),
            F.max("read_at").alias("last_high_at"),
            F.count("*").alias("records"),
            F.max("load").alias("peak_kw"),
        )
        .select(
            "meter_id", "started_at", "last_high_at", "records", "peak_kw", "cleared_at"
        )
        .withColumn(
            "duration_s", seconds_between(F.col("started_at"), F.col("cleared_at"))
        )
    )


def replay_polls(
    files_df: DataFrame,
    interval: timedelta = REFRESH_INTERVAL,
    threshold: float = ALERT_THRESHOLD_KW,
) -> DataFrame:
    """Return the alerts a dashboard polling every `interval` would have `raised` and `cleared`.

    Alert state only changes when a new file arrives, so only polls following a write are evaluated.
    """
    just_before_write = F.col("modified_at") - F.lit(timedelta(microseconds=1))
    polled_at = time_bucket_start(
        time_bucket_index(just_before_write, interval) + 1, interval
    )
    latest_per_poll = (
        timed_records(data_files(files_df).filter("modified_at IS NOT NULL"))
        .groupBy("meter_id", polled_at.alias("polled_at"))
        .agg(F.max(F.struct(*TIME_ORDER, alert_value().alias("load"))).alias("arrived"))
    )
    is_active = F.col("shown.load") > threshold
    was_active = F.coalesce(F.col("shown_before.load") > threshold, F.lit(False))
    polls = with_time_segments(
        latest_per_poll, "polled_at", interval * _POLLS_PER_SEGMENT
    )
    return (
        SegmentedWindow(["meter_id"], ["polled_at"])
        .max_before(polls, F.col("arrived"), "shown_before")
        .withColumn("shown", F.greatest("shown_before", "arrived"))
        .filter(is_active != was_active)
        .select(
            "meter_id",
            "polled_at",
            F.when(is_active, "raised").otherwise("cleared").alias("transition"),
            "shown.read_at",
            F.col("shown.load").alias("load_kw"),
        )
    )
