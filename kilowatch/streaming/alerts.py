"""Streaming overload alerts.

Per-key stateful functions would send all of a high-volume meter's records through one Python task.
These jobs store their state in tables instead and update it with operators that split skewed keys.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.fields import ALERT_THRESHOLD_KW
from kilowatch.functions.times import format_period, time_bucket_index, time_literal
from kilowatch.models.linear import LinearModel
from kilowatch.operators.latest import keep_last
from kilowatch.operators.sequences import SegmentedWindow, with_balanced_segments
from kilowatch.plans.dashboard import alert_value
from kilowatch.sources.archive import READING_KEY
from kilowatch.sources.folders import (
    get_rate_limited_root,
    list_folders,
    read_selected_files,
)
from kilowatch.sources.messages import ARRIVAL_ORDER
from kilowatch.sources.prediction_files import WRITE_ORDER, data_files, timed_records
from kilowatch.storage.layers import KeyedTable, LayeredTable
from kilowatch.storage.scratch import cached, checkpointed
from kilowatch.storage.tables import read_table
from kilowatch.streaming.runner import finish, start_foreach_batch, write_batch_once
from kilowatch.streaming.scoring import read_predictions, start_scoring

_ALERT_LOG_SCHEMA = "meter_id bigint, alert_no bigint, read_at timestamp_ntz, load_kw double, file_id bigint"
_EDGE_STATE_SCHEMA = (
    "meter_id bigint, read_at timestamp_ntz, load_kw double, alerts bigint"
)
ALERT_STATE_SCHEMA = (
    "meter_id bigint, predictions bigint, latest_at timestamp_ntz, last_value_kw double, "
    "active boolean, alerts_raised bigint"
)
_STORED_PREDICTIONS_SCHEMA = (
    "meter_id bigint, read_at timestamp_ntz, received_at timestamp_ntz, message_id bigint, "
    "predicted_load_kw double, period string"
)
_SPANS_SCHEMA = (
    "meter_id bigint, period string, predictions bigint, latest_at timestamp_ntz, "
    "first_kw double, last_kw double, alerts bigint"
)
_MIN_SPAN_DURATION = timedelta(minutes=1)


def advance_alerts(
    state: DataFrame, records: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts triggered by new prediction records and each meter's updated state.

    Records are applied in write order, ignoring any with an event time older than one already seen.
    The current record is therefore always the maximum by event time and then write order, so a
    running maximum replaces sequential processing. Each meter's state is prepended as its first row.
    """
    order_by = ("is_new", *WRITE_ORDER)
    window = SegmentedWindow(["meter_id"], order_by)
    new_records = records.selectExpr("*", "1L AS alerts", "true AS is_new")
    combined = new_records.unionByName(
        state.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    combined = with_balanced_segments(combined, ["meter_id"], order_by)

    follows_normal_load = (F.col("read_at") >= F.col("before.read_at")) & (
        F.col("before.load_kw") <= threshold
    )
    triggers_alert = (F.col("load_kw") > threshold) & (
        F.isnull("before") | follows_normal_load
    )
    with_previous = window.max_before(
        combined, F.struct("read_at", *order_by, "load_kw"), "before"
    )
    alerts_and_state = checkpointed(
        with_previous.filter(triggers_alert | ~F.col("is_new")).drop("before")
    )

    alerts = (
        window.sum_before(alerts_and_state, F.col("alerts"), "earlier")
        .filter("is_new")
        .selectExpr(
            "meter_id", "earlier + 1 AS alert_no", "read_at", "load_kw", "file_id"
        )
    )
    latest = keep_last(combined, ["meter_id"], ("read_at", *order_by))
    totals = alerts_and_state.groupBy("meter_id").agg(F.sum("alerts").alias("alerts"))
    new_state = latest.select("meter_id", "read_at", "load_kw").join(
        totals, "meter_id", "left"
    )
    return alerts, new_state.fillna({"alerts": 0})


def _include_tied_files(
    batch: DataFrame, batch_id: int, root: str, ties_table: KeyedTable
) -> DataFrame:
    """Add all files sharing the batch's latest modification time, and drop those added earlier.

    Spark splits files with equal modification times across batches in arbitrary order, so they are
    always processed together. `ties_table` tracks them so that later batches skip them.
    """
    max_modified_at = batch.agg(F.max("modified_at")).first()[0]
    if max_modified_at is None:
        return batch
    is_tied = F.col("modified_at") == time_literal(max_modified_at)
    listing = list_folders(batch.sparkSession, root).filter(is_tied)
    tied_files = ties_table.add(listing.select("modified_at", "path"), batch_id)
    processed_files = ties_table.matching(batch.select("modified_at"), before=batch_id)
    return (
        batch.filter(~is_tied)
        .union(read_selected_files(tied_files))
        .join(processed_files, "path", "left_anti")
    )


def start_alert_log(
    listing: DataFrame,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
    threshold: float = ALERT_THRESHOLD_KW,
) -> StreamingQuery:
    """Log an alert, exactly once, each time a meter's latest prediction rises above the threshold.

    Files must arrive in write order (time, then path) across batches, as they do from a directory
    stream. Order within a batch does not matter. Each batch reads and writes state only for the
    meters it contains.
    """
    state_table = KeyedTable(f"{checkpoint}/meters", _EDGE_STATE_SCHEMA, ["meter_id"])
    ties_table = KeyedTable(
        f"{checkpoint}/ties",
        "modified_at timestamp_ntz, path string",
        ["modified_at", "path"],
    )
    root = get_rate_limited_root(listing)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        files = (
            _include_tied_files(batch, batch_id, root, ties_table) if root else batch
        )
        columns = "meter_id", "read_at", *WRITE_ORDER, alert_value().alias("load_kw")
        with cached(timed_records(data_files(files)).select(*columns)) as records:
            prev_state = state_table.matching(
                records.select("meter_id"), before=batch_id
            ).drop("batch_id")
            alerts, new_state = advance_alerts(prev_state, records, threshold)
        write_batch_once(alerts, output, batch_id, "parquet")
        state_table.add(new_state, batch_id)

    return start_foreach_batch(listing, process_batch, checkpoint, interval)


def read_alert_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by `start_alert_log`, numbered per meter."""
    return read_table(spark, output, _ALERT_LOG_SCHEMA)


def _merge_spans(spans: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Merge time spans per key. An overload that crosses a span boundary counts as one alert."""
    window = Window.partitionBy(*keys).orderBy("latest_at")
    is_continuation = (F.lag("last_kw").over(window) > threshold) & (
        F.col("first_kw") > threshold
    )
    return (
        spans.withColumn("continues", is_continuation)
        .groupBy(*keys)
        .agg(
            F.sum("predictions").alias("predictions"),
            F.max("latest_at").alias("latest_at"),
            F.min_by("first_kw", "latest_at").alias("first_kw"),
            F.max_by("last_kw", "latest_at").alias("last_kw"),
            (F.sum("alerts") - F.count_if("continues")).alias("alerts"),
        )
    )


def _build_period_spans(predictions: DataFrame, threshold: float) -> DataFrame:
    """Aggregate predictions into one span per meter and period.

    Pre-aggregating by minute limits each window partition to one minute of raw predictions.
    """
    prediction_spans = predictions.select(
        "meter_id",
        "period",
        time_bucket_index(F.col("read_at"), _MIN_SPAN_DURATION).alias("minute"),
        F.lit(1).alias("predictions"),
        F.col("read_at").alias("latest_at"),
        F.col("predicted_load_kw").alias("first_kw"),
        F.col("predicted_load_kw").alias("last_kw"),
        (F.col("predicted_load_kw") > threshold).cast("int").alias("alerts"),
    )
    minute_spans = _merge_spans(
        prediction_spans, ["meter_id", "period", "minute"], threshold
    )
    return _merge_spans(minute_spans, ["meter_id", "period"], threshold)


def _compute_alert_states(spans: DataFrame, threshold: float) -> DataFrame:
    return _merge_spans(spans, ["meter_id"], threshold).select(
        "meter_id",
        "predictions",
        "latest_at",
        F.col("last_kw").alias("last_value_kw"),
        (F.col("last_kw") > threshold).alias("active"),
        F.col("alerts").alias("alerts_raised"),
    )


def _state_table(output: str) -> KeyedTable:
    return KeyedTable(f"{output}/alert_state", ALERT_STATE_SCHEMA, ["meter_id"])


def start_alert_states(
    predictions: DataFrame,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
    threshold: float = ALERT_THRESHOLD_KW,
    period: str = "day",
) -> StreamingQuery:
    """Maintain each meter's alert state in `alert_state` under `output` from a prediction stream.

    Late or corrected predictions are applied in event-time order and can add or retract an alert.
    Deduplicated predictions are therefore stored in `kept`, and each batch recomputes the summaries
    in `spans` for the affected meters and periods. Those meters' states are then rebuilt from their
    summaries; other meters are unchanged.
    """
    deduplicate = partial(keep_last, keys=READING_KEY, order=ARRIVAL_ORDER)
    predictions_table = LayeredTable(
        f"{output}/kept", _STORED_PREDICTIONS_SCHEMA, deduplicate, "period"
    )
    spans_table = KeyedTable(f"{output}/spans", _SPANS_SCHEMA, ["meter_id", "period"])
    state_table = _state_table(output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_rows = predictions_table.touched(
            predictions_table.add(batch, batch_id).select("meter_id", "period"),
            batch_id,
        )
        meter_ids = spans_table.add(
            _build_period_spans(affected_rows, threshold), batch_id
        ).select("meter_id")
        state_table.add(
            _compute_alert_states(spans_table.touched(meter_ids, batch_id), threshold),
            batch_id,
        )

    valid_predictions = (
        predictions.select(*READING_KEY, *ARRIVAL_ORDER, "predicted_load_kw")
        .filter("meter_id IS NOT NULL AND read_at IS NOT NULL")
        .withColumn("period", format_period(F.col("read_at"), period))
    )
    return start_foreach_batch(valid_predictions, process_batch, checkpoint, interval)


def start_alert_chain(
    messages: DataFrame,
    model: LinearModel,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
    threshold: float = ALERT_THRESHOLD_KW,
    period: str = "day",
) -> list[StreamingQuery]:
    """Score messages into `predictions` under `output` and maintain alert states from those files.

    Each stage has its own subdirectory of `checkpoint`. Without an `interval`, scoring finishes
    before alerting starts.
    """
    predictions_path = f"{output}/predictions"
    scoring_query = start_scoring(
        messages, model, predictions_path, f"{checkpoint}/scoring", interval
    )
    if interval is None:
        finish(scoring_query)
    predictions = read_predictions(
        messages.sparkSession, predictions_path, streaming=True
    )
    alert_checkpoint = f"{checkpoint}/alerting"
    return [
        scoring_query,
        start_alert_states(
            predictions, output, alert_checkpoint, interval, threshold, period
        ),
    ]


def read_alert_states(spark: SparkSession, output: str) -> DataFrame:
    """Read the alert states written by `start_alert_states`."""
    return _state_table(output).read(spark).drop("batch_id")
