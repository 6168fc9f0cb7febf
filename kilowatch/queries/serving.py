"""Queries for scoring with saved load models, and for the downstream dashboards and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kilowatch.fields import FEATURES
from kilowatch.models.linear import LinearModel
from kilowatch.models.registry import save_model
from kilowatch.plans import (
    alert_history,
    dashboard,
    evaluation,
    prediction_history,
    statistics,
)
from kilowatch.plans.training import fit_archive
from kilowatch.queries import folder
from kilowatch.sources.topics import Topic
from kilowatch.storage.scratch import new_folder
from kilowatch.streaming import alerts, landing, live_tables, recovery, scoring
from kilowatch.streaming.runner import finish

# Assumed initial start time of the live scoring job.
FIRST_START = datetime(2025, 3, 2)

SCORED_MESSAGES_SCHEMA = (
    "message_id bigint, meter_id bigint, timestamp_text string, "
    + ", ".join(f"{name} double" for name in (*FEATURES, "predicted_load_kw"))
)


def _score_topic(spark: SparkSession, data_dir: str, model: LinearModel) -> DataFrame:
    output, checkpoint = folder.new_stream_folders(spark, "predictions")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(scoring.start_scoring(messages, model, output, checkpoint))
    return scoring.read_predictions(spark, output)


@folder.empty_without_model(SCORED_MESSAGES_SCHEMA)
def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the current plain model and read back the prediction files."""
    return _score_topic(
        spark, data_dir, folder.load_model_registry(spark, data_dir).current("plain")
    )


@folder.empty_without_model(
    "message_id bigint, meter_id bigint, shard_id bigint, shard_offset bigint, "
    "timestamp_text string, predicted_load_kw double"
)
def score_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic starting from its latest offsets as of `FIRST_START`."""
    model = folder.load_model_registry(spark, data_dir).current("plain")
    output, checkpoint = folder.new_stream_folders(spark, "predictions")
    topic = Topic(
        folder.table_path_glob(data_dir, "meter_messages"), "latest", as_of=FIRST_START
    )
    finish(
        scoring.start_scoring(topic.open(spark, checkpoint), model, output, checkpoint)
    )
    return scoring.read_predictions(spark, output)


@folder.empty_without_model(
    "message_id bigint, meter_id bigint, read_at timestamp_ntz, model_id bigint, "
    "filled_features int, capped_features int, predicted_load_kw double"
)
def stream_score_with_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic in kW using the current bundle and its preprocessing statistics."""
    return _score_topic(
        spark, data_dir, folder.load_model_registry(spark, data_dir).current("bundle")
    )


@folder.empty_without_model(
    "message_id bigint, meter_id bigint, read_at timestamp_ntz, predicted_load_kw double"
)
def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the archive, save and reload it, then score the topic in kW."""
    bundle, _ = fit_archive(folder.readings(spark, data_dir))
    return _score_topic(
        spark, data_dir, save_model(spark, bundle, new_folder(spark, "models"))
    )


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the model version that was active when it arrived."""
    output, checkpoint = folder.new_stream_folders(spark, "predictions")
    messages = folder.stream(spark, data_dir, "meter_messages")
    models_path = folder.path(data_dir, "load_models")
    finish(scoring.start_rolling_scoring(messages, models_path, output, checkpoint))
    return scoring.read_rolling_predictions(spark, output)


@folder.empty_without_model(
    "reading_id bigint, meter_id bigint, read_at timestamp_ntz, model_id bigint, "
    "predicted_load_kw double, residual_kw double"
)
def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill kW predictions for the archive using the current bundle, partitioned by month."""
    bundle = folder.load_model_registry(spark, data_dir).current("bundle")
    output = new_folder(spark, "backfill")
    return evaluation.backfill_predictions(
        folder.readings(spark, data_dir), bundle, output
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error per meter between published predictions and observed loads."""
    listing = folder.prediction_files(spark, data_dir)
    return prediction_history.daily_accuracy(listing, folder.readings(spark, data_dir))


def scoring_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from reading to prediction file for each day."""
    return prediction_history.daily_delay(folder.prediction_files(spark, data_dir))


def latest_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a dashboard refresh reads (the latest 200 per meter) and their sizes."""

    def with_file_size(files: DataFrame) -> DataFrame:
        return files.selectExpr("*", "octet_length(content) AS bytes").drop("content")

    files = dashboard.read_newest_files(
        folder.scan_table(spark, data_dir, "prediction_files"), with_file_size
    )
    return files.select("meter_id", "file_id", "modified_at", "bytes")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each meter's dashboard view and alert state once from its latest 200 files."""
    listing = folder.prediction_files(spark, data_dir)
    return dashboard.refresh(listing, new_folder(spark, "dashboard")).drop(
        "alert_updated_at"
    )


@folder.empty_without_model(
    "meter_id bigint, row_no int, message_id bigint, timestamp_text string, "
    "predicted_load_kw double, alert_active boolean, alert_updated_at string"
)
def replay_landed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard from landed files only, as of the last message's arrival time."""
    model = folder.load_model_registry(spark, data_dir).current("plain")
    landing_path, checkpoint = folder.new_stream_folders(spark, "landing")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(landing.start_landing(messages, landing_path, checkpoint))
    (as_of,) = (
        folder.scan_table(spark, data_dir, "meter_messages")
        .selectExpr("max(received_at)")
        .first()
    )
    return recovery.rebuild_dashboard(
        spark, landing_path, model, new_folder(spark, "dashboard"), as_of
    )


def dashboard_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a view of the latest 1000 predictions per meter as prediction files arrive."""
    view_path, checkpoint = folder.new_stream_folders(spark, "dashboard-view")
    listing = folder.stream(spark, data_dir, "prediction_files")
    finish(
        live_tables.start_dashboard_view(listing, view_path, checkpoint, interval=None)
    )
    return live_tables.read_dashboard_view(spark, view_path)


def latest_predictions_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest 500 predictions across all meters and flag the 200 shown on the page."""
    return dashboard.latest_page(folder.prediction_files(spark, data_dir))


def alert_state_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's alert banner, active when its latest predicted load exceeds 10 kW."""
    return dashboard.alert_banners(folder.prediction_files(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's overload episodes, from the rising edge until the alert clears."""
    return alert_history.find_alert_episodes(folder.prediction_files(spark, data_dir))


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay five-second polling to reconstruct the alerts operators saw raised and cleared."""
    return alert_history.replay_polls(folder.prediction_files(spark, data_dir))


def stream_alert_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert each time a meter's latest prediction rises above 10 kW."""
    output, checkpoint = folder.new_stream_folders(spark, "alert-log")
    listing = folder.stream(spark, data_dir, "prediction_files")
    finish(alerts.start_alert_log(listing, output, checkpoint))
    return alerts.read_alert_log(spark, output)


@folder.empty_without_model(alerts.ALERT_STATE_SCHEMA)
def messages_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-to-files-to-alerts pipeline and return each meter's final alert state."""
    model = folder.load_model_registry(spark, data_dir).current("plain")
    output, checkpoint = folder.new_stream_folders(spark, "alert-chain")
    messages = folder.stream(spark, data_dir, "meter_messages")
    for query in alerts.start_alert_chain(messages, model, output, checkpoint):
        finish(query)
    return alerts.read_alert_states(spark, output)


@folder.empty_without_model(
    "threshold_kw double, hits bigint, false_alarms bigint, misses bigint, quiet bigint, "
    "alert_precision double, alert_recall double"
)
def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well alert thresholds from 5 to 15 kW detect actual loads above 10 kW."""
    bundle = folder.load_model_registry(spark, data_dir).current("bundle")
    return evaluation.threshold_sweep(folder.readings(spark, data_dir), bundle)


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest warning and alert thresholds for each meter from its upper load percentiles."""
    return statistics.suggest_thresholds(folder.readings(spark, data_dir))
