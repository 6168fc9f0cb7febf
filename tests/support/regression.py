"""Reference regressions on full design matrices, used to verify the moment-based Spark fits."""

import numpy as np
import pandas as pd

from kilowatch.fields import FEATURES, FLAGS, LABEL, NUMERIC_COLUMNS
from tests.support.compare import load_readings_pdf

TERMS = [*FEATURES, "intercept"]


def load_complete_readings_pdf(data_dir: str) -> pd.DataFrame:
    return load_readings_pdf(data_dir).dropna(subset=list(NUMERIC_COLUMNS))


def design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].assign(intercept=1).to_numpy(float)


def residuals(pdf: pd.DataFrame, weights) -> np.ndarray:
    return pdf[LABEL].to_numpy() - design_matrix(pdf) @ np.asarray(weights)


def rmse(pdf: pd.DataFrame, weights) -> float:
    return float(np.sqrt(np.mean(residuals(pdf, weights) ** 2)))


def ridge(pdf: pd.DataFrame, penalty: float = 0.1) -> list[float]:
    """Fit ridge regression as least squares augmented with one penalty row per feature."""
    x, y = design_matrix(pdf), pdf[LABEL].to_numpy()
    active_mask = np.append(np.ptp(x[:, :-1], axis=0) > 0, True)
    penalty_rows = np.diag(
        x[:, active_mask].std(axis=0) * np.sqrt(len(y) * penalty / y.std())
    )
    weights = np.zeros(len(TERMS))
    targets = np.append(y, np.zeros(len(penalty_rows)))
    weights[active_mask] = np.linalg.lstsq(
        np.vstack([x[:, active_mask], penalty_rows]), targets
    )[0]
    return weights.tolist()


def min_mean_absolute_error(pdf: pd.DataFrame) -> float:
    x, y = design_matrix(pdf), pdf[LABEL].to_numpy()
    scale = np.ones(len(y))
    for _ in range(400):
        abs_residuals = np.abs(
            y - x @ np.linalg.lstsq(x * scale[:, None], y * scale)[0]
        )
        scale = np.maximum(abs_residuals, 1e-7) ** -0.5
    return abs_residuals.mean()


def compute_cleaning_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute imputation, clipping and standardization stats per numeric column, in that order."""
    values = pdf[list(NUMERIC_COLUMNS)].astype(float)
    fill_values = values.mean()
    fill_values[list(FLAGS)] = np.trunc(fill_values[list(FLAGS)])
    imputed = values.fillna(fill_values)
    low = imputed.mean() - 3 * imputed.std()
    high = imputed.mean() + 3 * imputed.std()
    clipped = imputed.clip(low, high, axis=1)
    stddev = clipped.std().where(values.nunique() > 1, np.inf)
    return pd.DataFrame(
        dict(fill=fill_values, low=low, high=high, center=clipped.mean(), spread=stddev)
    )


def apply_cleaning(pdf: pd.DataFrame, stats: pd.DataFrame) -> pd.DataFrame:
    values = pdf.reindex(columns=stats.index).astype(float).fillna(stats.fill)
    return (values.clip(stats.low, stats.high, axis=1) - stats.center) / stats.spread


def fit_monthly_versions(data_dir: str) -> list[tuple]:
    """Fit one ridge model per month on all complete rows loaded by the end of that month."""
    pdf = load_complete_readings_pdf(data_dir)
    months = pdf.loaded_at.dt.to_period("M")
    training_sets = {
        month.start_time.date(): pdf[months <= month] for month in months.unique()
    }
    return [
        (month, term, weight, len(train_pdf))
        for month, train_pdf in training_sets.items()
        if len(train_pdf) >= 50
        for term, weight in zip(TERMS, ridge(train_pdf))
    ]
