"""Training jobs: clean the data, then fit, evaluate and save a ridge regression model of load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.errors import InputError, TooFewRowsError
from kilowatch.fields import LABEL, LABEL_CANDIDATES, NUMERIC_COLUMNS
from kilowatch.functions.expressions import sql_name
from kilowatch.functions.numbers import finite_or_else_sql
from kilowatch.functions.statistics import r_squared, rmse
from kilowatch.models.estimators import to_model_bundle, fit_ridge, fitted_value
from kilowatch.models.linear import LinearModel
from kilowatch.models.registry import save_model
from kilowatch.models.solvers import MIN_TRAINING_ROWS, PENALTY, ridge
from kilowatch.operators import cleaning
from kilowatch.operators.moments import collect_moments
from kilowatch.operators.split import SEED, is_held_out
from kilowatch.session import create_small_df
from kilowatch.sources.csv_files import CsvInput
from kilowatch.storage.scratch import cached
from kilowatch.storage.tables import replace_table

log = logging.getLogger(__name__)

TRAINING_SCHEMA = "term string, coefficient double, record_count bigint, test_rows bigint, rmse double, r2 double"
EFFECTS_SCHEMA = "feature string, coefficient double, kw_per_unit double, rmse double"


@dataclass(frozen=True)
class TrainingResult:
    """A model reloaded after saving, with its test set metrics in standardized units."""

    model: LinearModel
    record_count: int
    test_rows: int
    rmse: float | None
    r2: float | None

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `term`, with the counts and metrics repeated on each row."""
        model = self.model
        terms = [
            *zip(model.features, model.coefficients),
            ("intercept", model.intercept),
        ]
        rows = (
            (*term, self.record_count, self.test_rows, self.rmse, self.r2)
            for term in terms
        )
        return create_small_df(spark, rows, TRAINING_SCHEMA)


def choose_label(columns: Sequence[str]) -> str:
    """Return the first of `LABEL_CANDIDATES` found in `columns`, falling back to the last column."""
    return [*(name for name in LABEL_CANDIDATES if name in columns), columns[-1]][0]


def train_on_csv(
    csv_input: CsvInput,
    cleaned_path: str,
    registry_path: str,
    penalty: float = PENALTY,
    seed: int = SEED,
) -> TrainingResult:
    """Write cleaned records to `cleaned_path`, train on 80% of them and evaluate on the rest.

    All int and double columns except the label are features. The model is saved to `registry_path`
    with its feature order and cleaning parameters, so that it can be served in original units.
    """
    label = choose_label(csv_input.records.columns)
    numeric_cols = cleaning.cleanable_columns(csv_input.records)
    features = [name for name in numeric_cols if name != label]
    if not features:
        raise InputError(f"there is no numeric feature beside the label {label!r}")

    label_sql = sql_name(label)
    held_out = is_held_out(*map(sql_name, csv_input.records.columns), seed=seed)
    with cached(csv_input.records.withColumn("held_out", held_out)) as records_df:
        column_fits = cleaning.fit_cleaning(records_df, numeric_cols)
        record_count = (
            column_fits[numeric_cols[0]].present_values
            + column_fits[numeric_cols[0]].missing_values
        )
        if record_count < MIN_TRAINING_ROWS:
            raise TooFewRowsError(
                f"training needs {MIN_TRAINING_ROWS} records, got {record_count}"
            )
        cleaned_df = cleaning.apply_cleaning_params(
            records_df, cleaning.get_cleaning_params(column_fits)
        )
        cleaned_df = cleaned_df.withColumn(
            label,
            F.expr(finite_or_else_sql(f"try_cast(string({label_sql}) AS double)")),
        )
        stored_df = replace_table(cleaned_df, cleaned_path)
    csv_input.report_set_aside(cleaned_path)

    labelled_df = stored_df.filter(f"{label_sql} IS NOT NULL")
    fit = fit_ridge(
        labelled_df.filter("NOT held_out"), features, label, column_fits, penalty
    )
    residuals_df = labelled_df.filter("held_out").select(
        F.col(label_sql).alias("actual"),
        (F.col(label_sql) - fitted_value(fit, features)).alias("error"),
    )
    metrics = residuals_df.agg(
        F.count("*"), rmse("error"), r_squared("error", "actual")
    ).first()
    log.info("predicting %s on %d held-out records: RMSE %s, R² %s", label, *metrics)
    model = save_model(
        stored_df.sparkSession,
        to_model_bundle(fit, features, label, column_fits),
        registry_path,
    )
    return TrainingResult(model, record_count, *metrics)


def fit_archive(
    readings: DataFrame, penalty: float = PENALTY
) -> tuple[LinearModel, float]:
    """Fit a ridge model on all readings and return its bundle and training RMSE in standardized units.

    Only two passes are needed: the moments of the capped columns are used for both scaling and fitting.
    """
    limits = cleaning.get_cleaning_params(
        cleaning.fit_limits(readings, NUMERIC_COLUMNS)
    )
    capped_moments = collect_moments(
        readings, [F.expr(params.capped_sql(name)) for name, params in limits.items()]
    )
    if capped_moments is None:
        raise TooFewRowsError("there is no reading to train on")
    sample_variance = capped_moments.scatter.diagonal() / max(
        capped_moments.rows - 1, 1
    )
    centers = np.where(capped_moments.varies, capped_moments.mean, capped_moments.least)
    scales = np.where(capped_moments.varies, np.sqrt(sample_variance), 1.0)
    cleaning_params = {
        name: replace(limits[name], center=center, spread=scale)
        for name, center, scale in zip(limits, centers.tolist(), scales.tolist())
    }
    scaled_moments = capped_moments.scaled(centers, scales)
    fit = ridge(scaled_moments, penalty)
    return LinearModel(
        tuple(fit.coefficients.tolist()), fit.intercept, cleaning_params
    ), fit.rmse(scaled_moments)


def feature_effects(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return each feature's standardized ridge `coefficient` and its effect in kW per original unit."""
    bundle, train_rmse = fit_archive(readings, penalty)
    label_scale = bundle.figures(LABEL).spread
    rows = (
        (
            name,
            coefficient,
            coefficient * label_scale / bundle.figures(name).spread,
            train_rmse,
        )
        for name, coefficient in zip(bundle.features, bundle.coefficients)
    )
    return create_small_df(readings.sparkSession, rows, EFFECTS_SCHEMA)
