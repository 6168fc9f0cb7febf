"""Estimators that scan the training data directly instead of using precomputed moments."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_double, sql_name
from kilowatch.models.linear import LinearModel, weighted_sum_sql
from kilowatch.models.solvers import PENALTY, Fit, least_squares
from kilowatch.operators.cleaning import ColumnFit, CleaningParams, get_cleaning_params
from kilowatch.operators.moments import collect_moments

log = logging.getLogger(__name__)

_LOGISTIC_PENALTY = 1e-4
# Each iteration scans the data, so stop once the relative improvement falls below this value.
_LOGISTIC_TOLERANCE = 1e-4

# Iteratively reweighted least squares (IRLS) takes small steps, so a line search tries larger ones.
_STEP_SIZES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
_MAX_IRLS_ITERATIONS = 100
_MIN_IMPROVEMENT = 5e-5
# Floor residuals at this fraction of the MAE to cap the weights. This adds at most half the floor
# to the MAE.
_ERROR_FLOOR = 1e-3


def fitted_value(fit: Fit, features: Sequence[str]) -> Column:
    """Return the prediction expression for a fit. The feature columns must be non-null."""
    return F.expr(
        weighted_sum_sql(fit.intercept, fit.coefficients, list(map(sql_name, features)))
    )


def _fit_non_constant_features(
    estimator: Estimator,
    cleaned_df: DataFrame,
    features: Sequence[str],
    label: str,
    column_fits: Mapping[str, ColumnFit],
) -> Fit:
    """Fit without the constant features, which would make the normal equations singular."""
    selected_features = [name for name in features if column_fits[name].varies] or list(
        features[:1]
    )
    input_cols = [f"x{index}" for index in range(len(selected_features))]
    train_df = cleaned_df.selectExpr(*map(sql_name, [label, *selected_features])).toDF(
        "label", *input_cols
    )
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled_df.filter("label IS NOT NULL"))
    coefficients = dict(zip(selected_features, model.coefficients.toArray()))
    return Fit(
        np.array([coefficients.get(name, 0.0) for name in features]), model.intercept
    )


def fit_ridge(
    cleaned_df: DataFrame,
    features: Sequence[str],
    label: str,
    column_fits: Mapping[str, ColumnFit],
    penalty: float = PENALTY,
) -> Fit:
    """Fit Spark ML ridge regression on data cleaned with `column_fits`, skipping null labels."""
    estimator = LinearRegression(regParam=penalty, elasticNetParam=0.0)
    return _fit_non_constant_features(
        estimator, cleaned_df, features, label, column_fits
    )


def fit_logistic(
    cleaned_df: DataFrame,
    features: Sequence[str],
    label: str,
    column_fits: Mapping[str, ColumnFit],
) -> Fit:
    """Fit Spark ML logistic regression for a 0/1 label on features cleaned with `column_fits`."""
    estimator = LogisticRegression(
        family="binomial", regParam=_LOGISTIC_PENALTY, tol=_LOGISTIC_TOLERANCE
    )
    return _fit_non_constant_features(
        estimator, cleaned_df, features, label, column_fits
    )


def to_model_bundle(
    fit: Fit, features: Sequence[str], label: str, column_fits: Mapping[str, ColumnFit]
) -> LinearModel:
    """Bundle a fit with the cleaning parameters applied to its training data."""
    cleaning_params = {label: CleaningParams()} | get_cleaning_params(column_fits)
    coefficients = tuple(fit.coefficients.tolist())
    return LinearModel(
        coefficients, fit.intercept, cleaning_params, tuple(features), label
    )


def minimise_absolute_error(
    df: DataFrame, features: Sequence[str], label: str, initial_fit: Fit
) -> tuple[Fit, float]:
    """Minimise mean absolute error with IRLS and return the fit and its MAE. Cache `df` first.

    Each iteration solves a least-squares problem with rows weighted by their inverse absolute
    residual, then evaluates several step sizes toward that solution in a single pass.
    """

    def residual(fit: Fit) -> Column:
        return F.col(label) - fitted_value(fit, features)

    fit = initial_fit
    mae = df.agg(F.avg(F.abs(residual(fit)))).first()[0]
    for _ in range(_MAX_IRLS_ITERATIONS):
        if mae == 0.0:
            break
        weight = 1.0 / F.greatest(F.abs(residual(fit)), F.lit(_ERROR_FLOOR * mae))
        weighted_fit = least_squares(collect_moments(df, [*features, label], weight))
        residuals_df = df.select(
            residual(fit).alias("here"), residual(weighted_fit).alias("there")
        )
        mae_exprs = (
            f"avg(abs(here + {sql_double(step)} * (there - here)))"
            for step in _STEP_SIZES
        )
        best_mae, best_step = min(
            zip(residuals_df.selectExpr(*mae_exprs).first(), _STEP_SIZES)
        )
        improvement = 1 - best_mae / mae
        if improvement > 0:
            fit, mae = fit.toward(weighted_fit, best_step), best_mae
        if improvement < _MIN_IMPROVEMENT:
            break
    else:
        log.warning(
            "the robust fit was still improving after %d iterations",
            _MAX_IRLS_ITERATIONS,
        )
    return fit, mae
