"""Variants of the linear load model, fitted to the archive's complete rows in original units."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.fields import FEATURES, LABEL, NUMERIC_COLUMNS
from kilowatch.functions.times import month_start
from kilowatch.models.estimators import minimise_absolute_error
from kilowatch.models.solvers import (
    MIN_TRAINING_ROWS,
    PENALTY,
    lasso,
    lasso_objective,
    least_squares,
    ridge,
)
from kilowatch.operators.moments import (
    Moments,
    collect_grouped_moments,
    collect_moments,
    map_moments,
    total,
)
from kilowatch.session import create_small_df
from kilowatch.sources.archive import drop_incomplete_rows
from kilowatch.storage.scratch import cached

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)


def monthly_moments(readings: DataFrame, time_col: str) -> dict[date, Moments]:
    """Compute the moments of the complete rows per calendar month of `time_col`, oldest first."""
    complete_df = drop_incomplete_rows(readings).filter(F.col(time_col).isNotNull())
    moments_by_epoch_day = collect_grouped_moments(
        complete_df, NUMERIC_COLUMNS, F.unix_date(month_start(F.col(time_col)))
    )
    return {
        date(1970, 1, 1) + timedelta(days): moments
        for days, moments in moments_by_epoch_day.items()
    }


def cumulative_moments(
    moments_by_month: Mapping[date, Moments],
) -> Iterator[tuple[date, Moments]]:
    """Return each month in order, with the cumulative moments up to and including that month."""
    months = sorted(moments_by_month)
    return zip(months, accumulate(moments_by_month[month] for month in months))


def fit_ridge_per_meter(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit a ridge model for each meter with enough rows, on the executor that merges its moments."""

    def fit_meter(meter_id: int, moments: Moments) -> list[tuple]:
        if moments.rows < MIN_TRAINING_ROWS:
            return []
        fit = ridge(moments, penalty)
        train_rmse = fit.rmse(moments)
        return [
            (meter_id, *term, moments.rows, train_rmse) for term in fit.terms(FEATURES)
        ]

    complete_df = drop_incomplete_rows(readings).filter("meter_id IS NOT NULL")
    schema = "meter_id bigint, term string, coefficient double, train_rows bigint, rmse_kw double"
    return map_moments(complete_df, NUMERIC_COLUMNS, "meter_id", fit_meter, schema)


def cross_validate_penalties(
    readings: DataFrame, penalties: Sequence[float] = PENALTIES, num_folds: int = 5
) -> DataFrame:
    """Cross-validate ridge penalties with folds grouped by day, in a single pass over the data.

    Readings from the same day are correlated, so splitting a day across folds would bias the
    result towards small penalties.
    """
    complete_df = drop_incomplete_rows(readings).filter("read_at IS NOT NULL")
    fold_id = F.expr(f"pmod(unix_date(date(read_at)), {num_folds})")
    fold_moments = list(
        collect_grouped_moments(complete_df, NUMERIC_COLUMNS, fold_id).values()
    )

    def compute_fold_rmses(penalty: float) -> list[float]:
        train_moments = (
            total(fold for fold in fold_moments if fold is not held_out)
            for held_out in fold_moments
        )
        return [
            ridge(train, penalty).rmse(held_out)
            for train, held_out in zip(train_moments, fold_moments)
        ]

    rmses_by_penalty = {
        penalty: compute_fold_rmses(penalty)
        for penalty in penalties
        if len(fold_moments) > 1
    }
    best_penalty = min(
        rmses_by_penalty,
        key=lambda penalty: (fmean(rmses_by_penalty[penalty]), -penalty),
        default=None,
    )
    return create_small_df(
        readings.sparkSession,
        (
            (penalty, fmean(rmses), max(rmses), penalty == best_penalty)
            for penalty, rmses in rmses_by_penalty.items()
        ),
        "penalty double, mean_rmse_kw double, worst_rmse_kw double, best boolean",
    )


def backtest_monthly(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Evaluate each month with a ridge model trained on all earlier months, in a single pass."""
    moments_by_month = monthly_moments(readings, "read_at")
    results = []
    for (_, train_moments), month in zip(
        cumulative_moments(moments_by_month), sorted(moments_by_month)[1:]
    ):
        if train_moments.rows >= MIN_TRAINING_ROWS:
            fit = ridge(train_moments, penalty)
            test_moments = moments_by_month[month]
            results.append(
                (
                    month,
                    train_moments.rows,
                    test_moments.rows,
                    fit.rmse(test_moments),
                    fit.r_squared(test_moments),
                )
            )
    schema = "month_start date, train_rows bigint, test_rows bigint, rmse_kw double, r2 double"
    return create_small_df(readings.sparkSession, results, schema)


def _has_enough_rows(moments: Moments | None) -> bool:
    return moments is not None and moments.rows >= MIN_TRAINING_ROWS


def fit_sparse_model(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit a lasso model for feature selection. Terms with a nonzero coefficient are `selected`."""
    moments = collect_moments(drop_incomplete_rows(readings), NUMERIC_COLUMNS)
    results = []
    if _has_enough_rows(moments):
        fit = lasso(moments, penalty)
        summary = moments.rows, lasso_objective(fit, moments, penalty)
        results = [
            (term, coefficient, coefficient != 0, *summary)
            for term, coefficient in fit.terms(FEATURES)
        ]
    schema = "term string, coefficient double, selected boolean, train_rows bigint, objective double"
    return create_small_df(readings.sparkSession, results, schema)


def fit_robust_model(readings: DataFrame) -> DataFrame:
    """Fit a least absolute deviations model, which is robust to spikes and error codes."""
    results = []
    with cached(drop_incomplete_rows(readings).select(*NUMERIC_COLUMNS)) as complete_df:
        moments = collect_moments(complete_df, NUMERIC_COLUMNS)
        if _has_enough_rows(moments):
            fit, mae = minimise_absolute_error(
                complete_df, FEATURES, LABEL, least_squares(moments)
            )
            results = [(*term, moments.rows, mae) for term in fit.terms(FEATURES)]
    schema = "term string, coefficient double, train_rows bigint, mae_kw double"
    return create_small_df(readings.sparkSession, results, schema)
