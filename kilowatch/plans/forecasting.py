"""Forecasting models that train on readings before a cutoff and score those at or after it."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.errors import TooFewRowsError
from kilowatch.fields import FEATURES, LABEL, MEASURES
from kilowatch.functions.expressions import sql_double
from kilowatch.functions.numbers import all_finite
from kilowatch.functions.statistics import r_squared, rmse
from kilowatch.functions.times import HOUR, time_bucket_start, time_literal
from kilowatch.models.estimators import to_model_bundle, fit_logistic
from kilowatch.models.linear import weighted_sum_sql
from kilowatch.models.registry import save_model
from kilowatch.models.solvers import MIN_TRAINING_ROWS, Fit, ridge
from kilowatch.operators import cleaning
from kilowatch.operators.moments import Moments, collect_moments
from kilowatch.operators.summaries import describe
from kilowatch.plans.demand import hourly_loads
from kilowatch.session import create_small_df
from kilowatch.sources.archive import drop_incomplete_rows, without_repeats
from kilowatch.storage.scratch import checkpointed
from kilowatch.storage.tables import replace_table

log = logging.getLogger(__name__)

# Knots of each measure's piecewise-linear response, in standard deviations from its mean.
_KNOTS = (-1.0, 0.0, 1.0, 3.0)
_ADDITIVE_TERMS_SCHEMA = "position int, feature string, knot double, coefficient double"


@dataclass(frozen=True)
class AdditiveTerm:
    """One term of an additive model: a feature, a hinge `max(feature, knot)`, or the intercept."""

    feature: str | None
    knot: float | None = None
    coefficient: float = 0.0

    def sql(self) -> str:
        """Return the SQL expression for this term's basis function, without the coefficient."""
        if self.feature is None:
            return "1D"
        if self.knot is None:
            return f"double({self.feature})"
        return f"greatest({self.feature}, {sql_double(self.knot)})"


def _fit_weak_ridge(moments: Moments) -> Fit:
    """Fit a ridge regression with a penalty equivalent to one row, to stabilize collinear terms."""
    return ridge(moments, moments.deviation[-1] / moments.rows)


def fit_additive(train_df: DataFrame) -> list[AdditiveTerm]:
    """Fit load as a sum of piecewise-linear responses, one per feature, in two passes.

    The knots capture threshold effects, such as load rising only above a certain temperature, and
    let the response saturate at extremely high sensor values.
    """
    stats = {row.column_name: row for row in describe(train_df, MEASURES).collect()}
    if min(row.present_values for row in stats.values()) < MIN_TRAINING_ROWS:
        raise TooFewRowsError(f"training needs {MIN_TRAINING_ROWS} complete readings")
    terms = [AdditiveTerm(name) for name in FEATURES]
    for name in MEASURES:
        terms += [
            AdditiveTerm(name, stats[name].mean + knot * stats[name].stddev)
            for knot in _KNOTS
        ]
    columns = [*(F.expr(term.sql()) for term in terms), LABEL]
    fit = _fit_weak_ridge(collect_moments(train_df, columns))
    fitted_terms = (
        replace(t, coefficient=c) for t, c in zip(terms, fit.coefficients.tolist())
    )
    return [*fitted_terms, AdditiveTerm(None, coefficient=fit.intercept)]


def additive_prediction(terms: Sequence[AdditiveTerm]) -> Column:
    """Build an additive model's prediction column for rows with no missing features."""
    term_exprs = [term.sql() for term in terms]
    return F.expr(
        weighted_sum_sql(0.0, [term.coefficient for term in terms], term_exprs)
    )


def save_additive(
    spark: SparkSession, terms: Sequence[AdditiveTerm], path: str
) -> None:
    """Save an additive model as a table with one row per term, preserving term order."""
    rows = ((position, *astuple(term)) for position, term in enumerate(terms))
    replace_table(
        create_small_df(spark, rows, _ADDITIVE_TERMS_SCHEMA).coalesce(1), path
    )


def load_additive(spark: SparkSession, path: str) -> list[AdditiveTerm]:
    """Load a model written by `save_additive`."""
    rows = spark.read.schema(_ADDITIVE_TERMS_SCHEMA).parquet(path).collect()
    return [AdditiveTerm(*row[1:]) for row in sorted(rows)]


def _split_by_cutoff(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and rows at or after it, dropping null timestamps."""
    is_before_cutoff = F.col(time_column) < time_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def predict_nonlinear(
    readings: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Fit and save an additive model on complete readings before `cutoff`, and score later ones."""
    history_df, test_df = _split_by_cutoff(
        drop_incomplete_rows(readings), "read_at", cutoff
    )
    terms = fit_additive(
        checkpointed(without_repeats(history_df).select(*FEATURES, LABEL))
    )
    save_additive(readings.sparkSession, terms, model_path)
    predicted = additive_prediction(terms).alias("predicted_load_kw")
    scored = test_df.select("reading_id", "meter_id", LABEL, predicted)
    predictions = checkpointed(without_repeats(scored))
    errors = predictions.withColumn("error", F.expr(f"{LABEL} - predicted_load_kw"))
    metrics = errors.agg(rmse("error"), r_squared("error", LABEL)).first()
    log.info(
        "additive load model on readings from %s on: RMSE %s kW, R² %s",
        cutoff,
        *metrics,
    )
    return predictions


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add lagged load features per meter. Each window partition has one row per clock hour."""
    meter_window = Window.partitionBy("meter_id").orderBy("hour")

    def lagged_mean(name: str, max_lag: int, min_lag: int) -> Column:
        return F.avg(name).over(meter_window.rangeBetween(-max_lag, -min_lag))

    return hourly_df.withColumns(
        {
            "previous_kw": lagged_mean("load", 1, 1),
            "previous_least": lagged_mean("least", 1, 1),
            "previous_greatest": lagged_mean("greatest", 1, 1),
            "second_last": lagged_mean("load", 2, 2),
            "day_mean": lagged_mean("load", 24, 1),
            "yesterday": lagged_mean("load", 24, 24),
        }
    )


def forecast_next_hour(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each meter's hourly load from the cutoff on, where the previous hour has data.

    A single fleet-wide model predicts the change from the previous hour. Meter ID is not a
    feature, so it also applies to unseen meters. With too little training data it falls back to a
    persistence forecast (no change).
    """
    hourly_df = (
        _with_lag_features(hourly_loads(readings))
        .filter("previous_kw IS NOT NULL")
        .withColumn("hour_start", time_bucket_start(F.col("hour"), HOUR))
    )
    train_df, test_df = _split_by_cutoff(checkpointed(hourly_df), "hour_start", cutoff)

    lag_columns = (
        "previous_least",
        "previous_greatest",
        "second_last",
        "day_mean",
        "yesterday",
    )
    lag_deltas = [f"coalesce({name} - previous_kw, 0D)" for name in lag_columns]
    # Daily seasonality scales with site size; the previous hour's minimum is a spike-robust proxy.
    seasonal_terms = [
        f"IF(pmod(hour, 24) = {hour}, abs(previous_least), 0D)" for hour in range(24)
    ]
    terms = lag_deltas + seasonal_terms
    moments = collect_moments(
        train_df, [*map(F.expr, terms), F.expr("load - previous_kw")]
    )
    delta_expr = "0D"
    if moments is not None and moments.rows >= MIN_TRAINING_ROWS:
        fit = _fit_weak_ridge(moments)
        delta_expr = weighted_sum_sql(fit.intercept, fit.coefficients, terms)
    forecast = f"previous_kw + {delta_expr} AS forecast_kw"
    return test_df.selectExpr(
        "meter_id", "hour_start", "load AS actual_kw", "previous_kw", forecast
    )


def predict_fault_risk(
    readings: DataFrame, cutoff: datetime, models_path: str
) -> DataFrame:
    """Train a transformer fault classifier and predict fault probabilities from the cutoff on.

    A logistic regression on capped measures is saved to the model table at `models_path` as a
    bundle that predicts log-odds.
    """
    label = "transformer_fault"
    valid_readings = readings.filter(all_finite(MEASURES) & F.col(label).isin(0, 1))
    history_df, test_df = _split_by_cutoff(valid_readings, "read_at", cutoff)
    train_df = checkpointed(without_repeats(history_df).select(*MEASURES, label))
    limits = cleaning.fit_limits(train_df, train_df.columns)
    if not limits.pop(label).varies:
        raise TooFewRowsError("training needs readings both with and without a fault")

    fit = fit_logistic(cleaning.cap(train_df, limits), MEASURES, label, limits)
    bundle = save_model(
        readings.sparkSession,
        to_model_bundle(fit, MEASURES, label, limits),
        models_path,
    )
    probability = (1 / (1 + F.exp(-bundle.prediction()))).alias("fault_probability")
    return without_repeats(test_df.select("reading_id", "meter_id", label, probability))
