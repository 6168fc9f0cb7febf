"""Scoring jobs that predict load for every message and append the predictions to JSON files."""

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.fields import (
    FEATURES,
    MEASURES,
    PREDICTION_FIELD,
    TIME_FIELD,
    WIRE_NAMES,
)
from kilowatch.functions.expressions import sql_name, with_columns_evaluated_once
from kilowatch.functions.numbers import count_missing
from kilowatch.functions.times import parse_time
from kilowatch.models.linear import (
    LinearModel,
    models_to_array,
    predict_from_model_column,
)
from kilowatch.models.registry import read_registry, log_rejected_model
from kilowatch.sources.messages import decode, with_outcome
from kilowatch.streaming.json_log import read_outcome, start_json_log
from kilowatch.streaming.runner import start_foreach_batch, write_batch_once

SCORED = "scored"


def score_messages(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Return one output record per message in a streaming or batch DataFrame.

    A well-formed message yields its timestamp text, its features under their JSON names (with
    missing values imputed by the model), the prediction, and counts of imputed and capped
    features. A malformed message is quarantined instead of being scored as all zeros.
    """
    model.check_features()
    imputed = (
        F.expr(model.figures(n).filled_sql(n)).alias(WIRE_NAMES[n]) for n in FEATURES
    )
    columns = [
        "shard_id",
        "shard_offset",
        F.col("timestamp_text").alias(TIME_FIELD),
        *imputed,
        model.prediction().alias(PREDICTION_FIELD),
        model.id_column(),
        count_missing(MEASURES).alias("filled_features"),
        model.capped_features().alias("capped_features"),
    ]
    return with_outcome(decode(messages), SCORED, columns)


def start_scoring(
    messages: DataFrame,
    model: LinearModel,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
    *,
    folder_per_meter: bool = False,
) -> StreamingQuery:
    """Score a stream with a single model, which is validated before the stream starts.

    Every record includes its meter id. `folder_per_meter` lets a dashboard refresh read only each
    meter's latest files, at the cost of one file per meter in every batch.
    """
    subfolders = ["meter_id"] if folder_per_meter else []
    records = score_messages(messages, model)
    return start_json_log(records, output, checkpoint, interval, subfolders=subfolders)


def read_predictions(
    spark: SparkSession, output: str, *, streaming: bool = False
) -> DataFrame:
    """Read `start_scoring` output, mapping JSON names to column names and parsing `read_at`."""
    numeric_columns = {WIRE_NAMES[name]: name for name in FEATURES}
    numeric_columns[PREDICTION_FIELD] = "predicted_load_kw"
    fields = f"{TIME_FIELD} string, " + ", ".join(
        f"{sql_name(key)} double" for key in numeric_columns
    )
    fields += ", model_id bigint, filled_features int, capped_features int"
    fields += ", shard_id bigint, shard_offset bigint"
    records = read_outcome(spark, output, SCORED, fields, streaming=streaming)
    renamed = records.withColumnsRenamed(
        numeric_columns | {TIME_FIELD: "timestamp_text"}
    )
    return renamed.withColumn("read_at", parse_time(F.col("timestamp_text")))


def score_as_of_receipt(
    messages: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Score each message with the latest model version saved at or before its `received_at`.

    The model and the prediction are null for messages received before the first version.
    """
    saved_times_json = json.dumps([model.saved_at.isoformat() for model in models])
    saved_times = F.from_json(F.lit(saved_times_json), "array<string>").cast(
        "array<timestamp_ntz>"
    )
    eligible_times = F.filter(
        saved_times, lambda saved_at: saved_at <= F.col("received_at")
    )
    model = F.get(models_to_array(models), F.size(eligible_times) - 1)
    with_model = with_columns_evaluated_once(decode(messages), {"model": model})
    prediction = predict_from_model_column("model").alias(PREDICTION_FIELD)
    timestamp_text = F.col("timestamp_text").alias(TIME_FIELD)
    return with_outcome(
        with_model, SCORED, [timestamp_text, "model.model_id", prediction]
    )


def start_rolling_scoring(
    messages: DataFrame,
    registry_path: str,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Score a stream, picking up new versions from the model registry without a restart.

    The registry is reloaded for each batch. Invalid versions are logged once and never served.
    """
    logged_rejections = set()

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        registry = read_registry(batch.sparkSession, registry_path)
        for rejection in sorted(registry.rejected().items() - logged_rejections):
            log_rejected_model(*rejection)
            logged_rejections.add(rejection)
        start, end = batch.agg(F.min("received_at"), F.max("received_at")).first()
        serving_models = registry.in_service(start, end) if start else []
        write_batch_once(
            score_as_of_receipt(batch, serving_models), output, batch_id, "json"
        )

    return start_foreach_batch(messages, score_batch, checkpoint, interval)


def read_rolling_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by `start_rolling_scoring`, each with its model version."""
    fields = f"model_id bigint, {sql_name(PREDICTION_FIELD)} double"
    records = read_outcome(spark, output, SCORED, fields)
    return records.withColumnRenamed(PREDICTION_FIELD, "predicted_load_kw")
