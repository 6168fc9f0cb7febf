"""Queries for training and evaluating load models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import drift, evaluation, forecasting, model_studies, training
from kilowatch.queries import folder
from kilowatch.sources.csv_files import parse_standard_exports
from kilowatch.storage.scratch import new_folder
from kilowatch.storage.tables import replace_table
from kilowatch.streaming import labelling, retraining
from kilowatch.streaming.runner import finish

# Forecasting queries train on readings before this cutoff and predict the rest.
FORECAST_CUTOFF = datetime(2024, 12, 1)


@folder.empty_without_model(training.TRAINING_SCHEMA)
def train_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge model on the CSV files and report its errors on a 20% holdout set."""
    root = new_folder(spark, "training")
    raw = parse_standard_exports(folder.load_exports(spark, data_dir))
    return training.train_on_csv(raw, f"{root}/cleaned", f"{root}/models").to_table(
        spark
    )


@folder.empty_without_model(training.EFFECTS_SCHEMA)
def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on the full cleaned archive and return each feature's effect on load."""
    return training.feature_effects(folder.readings(spark, data_dir))


def fit_ridge_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per meter and save the models to a single table."""
    models = model_studies.fit_ridge_per_meter(folder.readings(spark, data_dir))
    return replace_table(models, new_folder(spark, "meter-models"))


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge penalties using five-fold cross-validation grouped by day."""
    return model_studies.cross_validate_penalties(folder.readings(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining and report the error for each month."""
    return model_studies.backtest_monthly(folder.readings(spark, data_dir))


def fit_lasso_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso load model to select sensor features."""
    return model_studies.fit_sparse_model(folder.readings(spark, data_dir))


def fit_robust_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear load model that is robust to outliers such as spikes and error codes."""
    return model_studies.fit_robust_model(folder.readings(spark, data_dir))


@folder.empty_without_model(
    "reading_id bigint, meter_id bigint, load_kw double, predicted_load_kw double"
)
def nonlinear_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict load from the cutoff onward, modelling nonlinear effects such as temperature."""
    readings = folder.readings(spark, data_dir)
    model_path = new_folder(spark, "additive-model")
    return forecasting.predict_nonlinear(readings, FORECAST_CUTOFF, model_path)


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's load one hour ahead from its recent history and the hour of day."""
    return forecasting.forecast_next_hour(
        folder.readings(spark, data_dir), FORECAST_CUTOFF
    )


@folder.empty_without_model(
    "reading_id bigint, meter_id bigint, transformer_fault int, fault_probability double"
)
def transformer_fault_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transformer fault probability from the cutoff onward, using only measurements."""
    readings = folder.readings(spark, data_dir)
    models_path = new_folder(spark, "fault-models")
    return forecasting.predict_fault_risk(readings, FORECAST_CUTOFF, models_path)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all saved model versions and compare the usable ones on the labelled archive."""
    registry = folder.load_model_registry(spark, data_dir)
    return evaluation.compare_models(folder.readings(spark, data_dir), registry)


@folder.empty_without_model(
    "dimension string, bucket int, row_count bigint, bias_kw double, rmse_kw double, r2 double"
)
def model_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current bundle's errors by hour, weekday, month and missing feature count."""
    bundle = folder.load_model_registry(spark, data_dir).current("bundle")
    return evaluation.error_slices(folder.readings(spark, data_dir), bundle)


@folder.empty_without_model(
    "meter_id bigint, messages bigint, mean_raw double, mean_proper_kw double, "
    "mean_abs_gap double, false_alerts bigint, missed_alerts bigint"
)
def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-meter skew and alert errors from serving the current bundle on raw units."""
    bundle = folder.load_model_registry(spark, data_dir).current("bundle")
    return evaluation.serving_skew(folder.messages(spark, data_dir), bundle)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's drift between the training archive and the topic."""
    return drift.feature_drift(
        folder.readings(spark, data_dir), folder.messages(spark, data_dir)
    )


def stream_ridge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit one ridge model per ingestion month without rereading history."""
    output, checkpoint = folder.new_stream_folders(spark, "monthly-models")
    readings = folder.stream(spark, data_dir, "meter_readings")
    finish(retraining.start_monthly_refits(readings, output, checkpoint))
    return retraining.read_monthly_versions(spark, output)


def stream_label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live readings with their observed loads to build a training table."""
    output, checkpoint = folder.new_stream_folders(spark, "labelled-readings")
    messages = folder.stream(spark, data_dir, "meter_messages")
    loads = folder.stream(spark, data_dir, "observed_loads")
    finish(labelling.start_labelling(messages, loads, output, checkpoint))
    return labelling.read_labelled_readings(spark, output)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift monitor and report what drifted and whether a retrained model was promoted."""
    output, checkpoint = folder.new_stream_folders(spark, "drift-watch")
    query = retraining.start_drift_monitor(
        folder.stream(spark, data_dir, "meter_messages"),
        folder.path(data_dir, "meter_readings"),
        folder.path(data_dir, "load_models"),
        output,
        checkpoint,
        promoted=new_folder(spark, "promoted-models"),
    )
    finish(query)
    return retraining.read_drift_decisions(spark, output)
