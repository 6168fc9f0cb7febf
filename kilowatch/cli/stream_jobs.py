"""Streaming job entry points. SIGINT or SIGTERM stops a job after its current micro-batch."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from kilowatch.cli import options as opt
from kilowatch.fields import ALERT_THRESHOLD_KW, REFRESH_INTERVAL
from kilowatch.models.registry import read_registry
from kilowatch.models.solvers import PENALTY
from kilowatch.plans.dashboard import VIEW_ROWS
from kilowatch.sources import tables
from kilowatch.sources.folders import stream_folders
from kilowatch.sources.tables import stream_parquet
from kilowatch.sources.topics import Topic
from kilowatch.streaming import (
    activity,
    alerts,
    labelling,
    landing,
    live_tables,
    outliers,
    scoring,
)
from kilowatch.streaming.retraining import (
    DriftPolicy,
    start_drift_monitor,
    start_monthly_refits,
)
from kilowatch.streaming.runner import run_until_stopped


@dataclass(frozen=True)
class Run:
    """Options shared by all streaming jobs."""

    output: opt.OutputPath
    checkpoint: opt.CheckpointPath
    batch_size: opt.BatchSize = None
    interval: opt.TriggerInterval = REFRESH_INTERVAL.total_seconds()
    drain: opt.Drain = False

    @property
    def sink(self) -> tuple[str, str, timedelta | None]:
        """The output path, checkpoint path and trigger interval for the `start_...` functions."""
        interval = None if self.drain else timedelta(seconds=self.interval)
        return self.output, self.checkpoint, interval

    def topic(
        self,
        spark: SparkSession,
        source: str,
        start: str = "earliest",
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Return a streaming DataFrame of topic messages."""
        return Topic(source, start, self.batch_size, as_of).open(spark, self.checkpoint)

    def readings(self, spark: SparkSession, path: str) -> DataFrame:
        """Return a streaming DataFrame of archived readings."""
        return stream_parquet(spark, path, tables.READINGS_SCHEMA, self.batch_size)

    def listing(self, spark: SparkSession, path: str, layout: str) -> DataFrame:
        """Return a streaming DataFrame of prediction files."""
        if layout == "folders":
            return stream_folders(spark, path, self.batch_size)
        return stream_parquet(
            spark, path, tables.PREDICTION_FILES_SCHEMA, self.batch_size
        )


def land(
    spark: SparkSession,
    source: opt.Source,
    run: Run,
    lines_per_file: Annotated[int | None, "most messages in one landed file"] = None,
) -> None:
    """Ingest the topic from its earliest offsets into newline-delimited JSON files."""
    run_until_stopped(
        landing.start_landing(run.topic(spark, source), *run.sink, lines_per_file)
    )


def score(
    spark: SparkSession,
    source: opt.Source,
    models: opt.ModelsPath,
    run: Run,
    start: opt.StartingOffsets = "latest",
    kind: opt.ModelKind = "any",
    as_of: opt.AsOf = None,
    folder_per_meter: Annotated[
        bool, "write each meter's files to its own folder"
    ] = False,
) -> None:
    """Score each message with the current model and append the load predictions as JSON files."""
    model = read_registry(spark, models).current(kind)
    messages_df = run.topic(spark, source, start, as_of)
    query = scoring.start_scoring(
        messages_df, model, *run.sink, folder_per_meter=folder_per_meter
    )
    run_until_stopped(query)


def score_rolling(
    spark: SparkSession,
    source: opt.Source,
    models: opt.ModelsPath,
    run: Run,
    start: opt.StartingOffsets = "latest",
) -> None:
    """Score the topic, picking up new model versions without a restart."""
    messages_df = run.topic(spark, source, start)
    run_until_stopped(scoring.start_rolling_scoring(messages_df, models, *run.sink))


def score_and_alert(
    spark: SparkSession,
    source: opt.Source,
    models: opt.ModelsPath,
    run: Run,
    start: opt.StartingOffsets = "latest",
    kind: opt.ModelKind = "any",
    threshold: opt.AlertThreshold = ALERT_THRESHOLD_KW,
    period: opt.PartitionPeriod = "hour",
) -> None:
    """Score the topic, write prediction files and update each meter's alert state from them."""
    model = read_registry(spark, models).current(kind)
    messages_df = run.topic(spark, source, start)
    run_until_stopped(
        *alerts.start_alert_chain(messages_df, model, *run.sink, threshold, period)
    )


def keep_view(
    spark: SparkSession,
    predictions: opt.PredictionsPath,
    run: Run,
    layout: opt.PredictionLayout = "folders",
    row_limit: opt.RowLimit = VIEW_ROWS,
) -> None:
    """Update each meter's dashboard view as prediction files arrive."""
    listing_df = run.listing(spark, predictions, layout)
    run_until_stopped(
        live_tables.start_dashboard_view(listing_df, *run.sink, row_limit)
    )


def log_alerts(
    spark: SparkSession,
    predictions: opt.PredictionsPath,
    run: Run,
    layout: opt.PredictionLayout = "folders",
    threshold: opt.AlertThreshold = ALERT_THRESHOLD_KW,
) -> None:
    """Log an alert each time a meter's latest prediction rises above the threshold."""
    listing_df = run.listing(spark, predictions, layout)
    run_until_stopped(alerts.start_alert_log(listing_df, *run.sink, threshold))


def keep_readings(spark: SparkSession, source: opt.Source, run: Run) -> None:
    """Maintain a table of live readings, deduplicated by meter and timestamp."""
    run_until_stopped(
        live_tables.start_live_readings(run.topic(spark, source), *run.sink)
    )


def label_readings(
    spark: SparkSession,
    source: opt.Source,
    loads: Annotated[str, "folder of Parquet files with the loads observed"],
    run: Run,
) -> None:
    """Maintain a training table of live readings labelled with their observed loads."""
    loads_df = stream_parquet(
        spark, loads, tables.OBSERVED_LOADS_SCHEMA, run.batch_size
    )
    run_until_stopped(
        labelling.start_labelling(run.topic(spark, source), loads_df, *run.sink)
    )


def keep_windows(spark: SparkSession, source: opt.Source, run: Run) -> None:
    """Aggregate each meter's load over 15-minute windows that slide every 5 minutes."""
    run_until_stopped(
        live_tables.start_window_load(run.topic(spark, source), *run.sink)
    )


def keep_profiles(spark: SparkSession, readings: opt.ReadingsPath, run: Run) -> None:
    """Update the hourly, weekday and monthly load profiles as readings are archived."""
    run_until_stopped(
        activity.start_load_profiles(run.readings(spark, readings), *run.sink)
    )


def track_sessions(spark: SparkSession, source: opt.Source, run: Run) -> None:
    """Group each meter's messages into sessions of continuous activity."""
    run_until_stopped(activity.start_sessions(run.topic(spark, source), *run.sink))


def count_meters(spark: SparkSession, source: opt.Source, run: Run) -> None:
    """Compute approximate distinct counts of meters and readings by hour received."""
    run_until_stopped(
        activity.start_reporting_counts(run.topic(spark, source), *run.sink)
    )


def watch_outliers(
    spark: SparkSession, source: opt.Source, readings: opt.ReadingsPath, run: Run
) -> None:
    """Flag live values more than three standard deviations from the meter's historical mean."""
    limits = outliers.HistoryLimits(spark.read.parquet(readings))
    run_until_stopped(
        outliers.start_outlier_detection(run.topic(spark, source), limits, *run.sink)
    )


def watch_drift(
    spark: SparkSession,
    source: opt.Source,
    readings: opt.ReadingsPath,
    models: opt.ModelsPath,
    run: Run,
    max_psi: Annotated[
        float, "stability index above which to retrain"
    ] = DriftPolicy.max_psi,
) -> None:
    """Retrain when live data drifts from the archive, and save the model if it performs better."""
    messages_df = run.topic(spark, source)
    policy = DriftPolicy(max_psi=max_psi)
    run_until_stopped(
        start_drift_monitor(messages_df, readings, models, *run.sink, policy)
    )


def refit_monthly(
    spark: SparkSession,
    readings: opt.ReadingsPath,
    run: Run,
    penalty: opt.RidgePenalty = PENALTY,
) -> None:
    """Publish one ridge model per month as labelled readings are archived."""
    run_until_stopped(
        start_monthly_refits(run.readings(spark, readings), *run.sink, penalty)
    )


JOBS = (
    land,
    score,
    score_rolling,
    score_and_alert,
    keep_view,
    log_alerts,
    keep_readings,
    label_readings,
    keep_windows,
    keep_profiles,
    track_sessions,
    count_meters,
    watch_outliers,
    watch_drift,
    refit_monthly,
)
