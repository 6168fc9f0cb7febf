"""Batch scoring of the archive and evaluation of saved models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.fields import ALERT_THRESHOLD_KW, FEATURES, LABEL
from kilowatch.functions.expressions import sql_double, with_columns_evaluated_once
from kilowatch.functions.numbers import (
    all_finite,
    count_missing,
    nullify_non_finite,
    finite_or_null,
)
from kilowatch.functions.statistics import r_squared, rmse
from kilowatch.functions.times import calendar_buckets, format_period
from kilowatch.models.linear import (
    LinearModel,
    models_to_array,
    predict_from_model_column,
)
from kilowatch.models.registry import Registry
from kilowatch.operators.cleaning import validate_columns
from kilowatch.operators.reshape import unpivot_values
from kilowatch.session import create_small_df
from kilowatch.sources.archive import without_repeats
from kilowatch.sources.messages import decode_well_formed
from kilowatch.storage.scratch import checkpointed
from kilowatch.storage.tables import read_table, replace_partitions

SWEEP_THRESHOLDS_KW = tuple(5.0 + step / 4 for step in range(41))


def _filter_labelled(readings: DataFrame) -> DataFrame:
    return readings.filter(all_finite([LABEL]))


def backfill_predictions(
    readings: DataFrame, model: LinearModel, output_path: str
) -> DataFrame:
    """Write predictions for deduplicated readings to a month-partitioned table and return it.

    The affected partitions are overwritten, so reruns are idempotent.
    """
    model.check_features()
    validate_columns(readings, model.features)
    scored = readings.select(
        "reading_id",
        "meter_id",
        "read_at",
        model.id_column(),
        model.prediction().alias("predicted_load_kw"),
        finite_or_null(LABEL).alias("residual_kw"),
    ).withColumn("residual_kw", F.expr("residual_kw - predicted_load_kw"))
    month = F.coalesce(format_period(F.col("read_at"), "month"), F.lit("unknown"))
    predictions = without_repeats(scored).withColumn("month", month)
    replace_partitions(predictions, output_path, "month")
    return read_table(readings.sparkSession, output_path, predictions.schema).drop(
        "month"
    )


def _model_errors(readings: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    return (
        nullify_non_finite(_filter_labelled(readings), FEATURES)
        .select(*FEATURES, LABEL, F.explode(models_to_array(models)).alias("model"))
        .select(
            "model.model_id",
            LABEL,
            (F.col(LABEL) - predict_from_model_column("model")).alias("error"),
        )
        .groupBy("model_id")
        .agg(
            F.count("*").alias("row_count"),
            rmse("error").alias("rmse_kw"),
            F.expr("avg(abs(error)) AS mae_kw"),
            r_squared("error", LABEL).alias("r2"),
        )
    )


def compare_models(
    readings: DataFrame, registry: Registry, models_per_pass: int = 256
) -> DataFrame:
    """Return each model version's `kind` and, if usable, its error metrics on labelled rows.

    At most `models_per_pass` versions are loaded and evaluated in each pass over the readings.
    """
    pages = registry.usable_pages(models_per_pass)
    metrics = reduce(
        DataFrame.union, (checkpointed(_model_errors(readings, p)) for p in pages)
    )
    versions = registry.versions.select("model_id", "kind")
    row_count = F.expr("IF(kind = 'unusable', NULL, coalesce(row_count, 0))")
    return versions.join(metrics, "model_id", "left").withColumn("row_count", row_count)


def error_slices(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Compute error metrics by hour, weekday, month and number of missing features.

    Rows with a null timestamp fall in bucket -1 of each calendar dimension.
    """
    columns = {
        "error": F.col(LABEL) - model.prediction(),
        "missing": count_missing(FEATURES),
    }
    errors = (
        _filter_labelled(readings)
        .withColumns(columns)
        .select("read_at", LABEL, *columns)
    )
    buckets = calendar_buckets(F.col("read_at")) | {
        "missing_features": F.col("missing")
    }
    return (
        unpivot_values(errors, buckets, "dimension", "bucket")
        .fillna({"bucket": -1})
        .groupBy("dimension", "bucket")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("error").alias("bias_kw"),
            rmse("error").alias("rmse_kw"),
            r_squared("error", LABEL).alias("r2"),
        )
    )


def threshold_sweep(
    readings: DataFrame,
    model: LinearModel,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS_KW,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of overload alerts at each threshold.

    Readings are pre-aggregated by how many thresholds their prediction exceeds, so only those few
    counts, rather than every reading, are exploded per threshold.
    """
    sorted_thresholds = sorted(thresholds)
    exceeded = " + ".join(
        f"int(predicted > {sql_double(t)})" for t in sorted_thresholds
    )
    is_overload = (F.col(LABEL) > ALERT_THRESHOLD_KW).alias("high")
    predicted = model.prediction().alias("predicted")
    scored = _filter_labelled(readings).select("reading_id", is_overload, predicted)
    counts = (
        without_repeats(scored)
        .groupBy("high", F.expr(exceeded).alias("exceeded"))
        .count()
    )
    # Add a zero-count row so every threshold appears in the result even for empty input.
    zero_count_row = create_small_df(
        readings.sparkSession, [(False, 0, 0)], counts.schema.toDDL()
    )
    return (
        counts.union(zero_count_row)
        .select(
            "*",
            F.posexplode(F.lit(sorted_thresholds)).alias("position", "threshold_kw"),
        )
        .withColumn("alerts", F.expr("position < exceeded"))
        .groupBy("threshold_kw")
        .agg(
            F.expr("sum(IF(alerts AND high, count, 0)) AS hits"),
            F.expr("sum(IF(alerts AND NOT high, count, 0)) AS false_alarms"),
            F.expr("sum(IF(high AND NOT alerts, count, 0)) AS misses"),
            F.expr("sum(IF(alerts OR high, 0, count)) AS quiet"),
        )
        .withColumn("alert_precision", F.expr("try_divide(hits, hits + false_alarms)"))
        .withColumn("alert_recall", F.expr("try_divide(hits, hits + misses)"))
    )


def serving_skew(
    messages: DataFrame, bundle: LinearModel, threshold: float = ALERT_THRESHOLD_KW
) -> DataFrame:
    """Measure per-meter training-serving skew from scoring without the bundle's preprocessing."""
    scores = {
        "raw": replace(bundle, cleaning=None).prediction(),
        "proper": bundle.prediction(),
    }
    raw_alerts = F.col("raw") > threshold
    expected_alerts = F.col("proper") > threshold
    return (
        with_columns_evaluated_once(
            decode_well_formed(messages.filter("meter_id IS NOT NULL")), scores
        )
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("messages"),
            F.avg("raw").alias("mean_raw"),
            F.avg("proper").alias("mean_proper_kw"),
            F.expr("avg(abs(raw - proper)) AS mean_abs_gap"),
            F.count_if(raw_alerts & ~expected_alerts).alias("false_alerts"),
            F.count_if(expected_alerts & ~raw_alerts).alias("missed_alerts"),
        )
    )
