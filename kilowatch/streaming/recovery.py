"""Rebuild predictions and the dashboard from landed files after the topic's retention expires."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kilowatch.fields import ALERT_THRESHOLD_KW
from kilowatch.models.linear import LinearModel
from kilowatch.plans.dashboard import VIEW_ROWS, latest_entries, publish
from kilowatch.sources.messages import ARRIVAL_ORDER
from kilowatch.streaming.landing import read_landed_messages
from kilowatch.streaming.runner import finish
from kilowatch.streaming.scoring import read_predictions, start_scoring


def rebuild_dashboard(
    spark: SparkSession,
    landing_path: str,
    model: LinearModel,
    output: str,
    refreshed_at: datetime | None = None,
    row_limit: int = VIEW_ROWS,
    threshold: float = ALERT_THRESHOLD_KW,
) -> DataFrame:
    """Score the landed readings into `predictions` under `output` and `publish` the dashboard view.

    Scoring is checkpointed in `progress` under `output`, so a rerun processes only new files. If a
    meter has several messages with the same timestamp text, the view shows the last to arrive.
    """
    predictions_path = f"{output}/predictions"
    messages = read_landed_messages(spark, landing_path, streaming=True)
    finish(start_scoring(messages, model, predictions_path, f"{output}/progress"))
    predictions = (
        read_predictions(spark, predictions_path)
        .select(
            "meter_id", "timestamp_text", "read_at", *ARRIVAL_ORDER, "predicted_load_kw"
        )
        .filter("meter_id IS NOT NULL AND read_at IS NOT NULL")
    )
    entries = latest_entries(predictions, row_limit, ARRIVAL_ORDER)
    return publish(entries, output, threshold, refreshed_at, ["message_id"])
