"""Check fitted models against brute-force reference fits and on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kilowatch.errors import TooFewRowsError
from kilowatch.fields import FEATURES, LABEL
from kilowatch.models.estimators import fit_ridge
from kilowatch.plans import forecasting, model_studies, training
from kilowatch.plans.preparation import clean_readings
from kilowatch.queries import folder, modelling, serving
from kilowatch.queries.modelling import FORECAST_CUTOFF
from kilowatch.sources.csv_files import parse_standard_exports
from kilowatch.sources.messages import decode_well_formed
from tests.support import regression, rows
from tests.support.compare import assert_rows, load_readings_pdf, to_tuples
from tests.support.regression import TERMS, load_complete_readings_pdf, ridge, rmse


def extract_weights(result: pd.DataFrame) -> np.ndarray:
    return result.set_index("term").coefficient[TERMS].to_numpy()


def test_training_on_csv_approximately_minimises_ridge_objective(spark, learnable_dir):
    records = parse_standard_exports(
        folder.load_exports(spark, learnable_dir)
    ).records.toPandas()
    cleaned = regression.apply_cleaning(
        records, regression.compute_cleaning_stats(records)
    )

    def objective(weights):
        scaled = weights * regression.design_matrix(cleaned).std(axis=0)
        return (
            rmse(cleaned, weights) ** 2
            + 0.1 / cleaned[LABEL].std(ddof=0) * scaled @ scaled
        )

    result = modelling.train_load_model(spark, learnable_dir).toPandas()
    summary = result.iloc[0]
    record_count = len(records)
    assert summary.record_count == record_count
    assert abs(summary.test_rows - 0.2 * record_count) <= 2 * record_count**0.5
    assert objective(extract_weights(result)) <= 1.01 * objective(
        np.array(ridge(cleaned))
    )
    assert 0.5 < rmse(cleaned, extract_weights(result)) / summary.rmse < 2
    assert summary.r2 > 0.8


def test_ridge_coefficients_match_reference(spark, data_dir):
    pdf = load_readings_pdf(data_dir)
    stats = regression.compute_cleaning_stats(pdf)
    cleaned = regression.apply_cleaning(pdf, stats)
    weights, scale = ridge(cleaned), stats.spread
    expected = [
        (name, weight, weight * scale[LABEL] / scale[name], rmse(cleaned, weights))
        for name, weight in zip(FEATURES, weights)
    ]
    assert_rows(modelling.ridge_coefficients(spark, data_dir), expected)


def test_ridge_from_moments_matches_spark_ml(spark, awkward_dir):
    readings = folder.readings(spark, awkward_dir)
    cleaned, cleaning_stats = clean_readings(readings)
    spark_ml_model = fit_ridge(cleaned, FEATURES, LABEL, cleaning_stats)
    bundle, _ = training.fit_archive(readings)
    np.testing.assert_allclose(
        bundle.coefficients, spark_ml_model.coefficients, atol=1e-9
    )


def test_trained_model_serves_predictions_in_kilowatts(spark, data_dir):
    pdf = load_readings_pdf(data_dir)
    stats = regression.compute_cleaning_stats(pdf)
    weights = ridge(regression.apply_cleaning(pdf, stats))
    live_pdf = decode_well_formed(folder.messages(spark, data_dir)).toPandas()
    scaled = (
        regression.design_matrix(regression.apply_cleaning(live_pdf, stats)) @ weights
    )
    expected = scaled * stats.spread[LABEL] + stats.center[LABEL]
    actual = serving.train_then_serve(spark, data_dir).select(
        "message_id", "predicted_load_kw"
    )
    assert_rows(actual, zip(live_pdf.message_id.tolist(), expected.tolist()))


def test_ridge_per_meter_matches_reference(spark, data_dir):
    expected = []
    for meter_id, group in load_complete_readings_pdf(data_dir).groupby("meter_id"):
        if len(group) >= 50:
            weights = ridge(group)
            error = rmse(group, weights)
            expected += [
                (int(meter_id), *term, len(group), error)
                for term in zip(TERMS, weights)
            ]
    assert_rows(modelling.fit_ridge_by_meter(spark, data_dir), expected, 1e-8)


def test_constant_label_yields_intercept_only_model(spark):
    readings = [rows.reading(i, power_kw=float(i), load_kw=0.1) for i in range(50)]
    actual = model_studies.fit_ridge_per_meter(
        rows.to_spark_df(spark, "meter_readings", readings)
    )
    assert_rows(
        actual, [(1, term, 0.1 * (term == "intercept"), 50, 0.0) for term in TERMS]
    )


def test_ridge_cross_validation_matches_reference(spark, data_dir):
    pdf = load_complete_readings_pdf(data_dir).dropna(subset="read_at")
    folds = (pdf.read_at - pd.Timestamp(0)).dt.days % 5
    scores = {
        penalty: [
            rmse(pdf[folds == f], ridge(pdf[folds != f], penalty)) for f in set(folds)
        ]
        for penalty in model_studies.PENALTIES
    }
    best_penalty = min(scores, key=lambda penalty: np.mean(scores[penalty]))
    expected = [
        (p, np.mean(rmses), max(rmses), p == best_penalty)
        for p, rmses in scores.items()
    ]
    assert_rows(modelling.cross_validate_ridge(spark, data_dir), expected)


def test_monthly_backtest_matches_reference(spark, data_dir):
    pdf = load_complete_readings_pdf(data_dir).dropna(subset="read_at")
    months = pdf.read_at.dt.to_period("M")
    expected = []
    for month, test in pdf.groupby(months):
        if len(train := pdf[months < month]) >= 50:
            error = rmse(test, ridge(train))
            r2 = (
                1 - error**2 / test[LABEL].var(ddof=0)
                if test[LABEL].nunique() > 1
                else None
            )
            expected.append((month.start_time.date(), len(train), len(test), error, r2))
    assert_rows(modelling.monthly_backtest(spark, data_dir), expected)


def test_monthly_model_versions_match_reference(spark, data_dir):
    expected = regression.fit_monthly_versions(data_dir)
    assert_rows(modelling.stream_ridge_refresh(spark, data_dir), expected, 1e-8)


def test_lasso_model_satisfies_kkt_conditions(spark, data_dir):
    pdf = load_complete_readings_pdf(data_dir)
    result = modelling.fit_lasso_load_model(spark, data_dir).toPandas()
    weights = extract_weights(result)
    x = regression.design_matrix(pdf)
    residuals = regression.residuals(pdf, weights)
    varying = np.ptp(x, axis=0) > 0
    neg_grad = residuals @ x[:, varying] / len(x) / x[:, varying].std(axis=0)
    active = weights[varying] != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    np.testing.assert_allclose(
        neg_grad[active], 0.1 * np.sign(weights[varying][active]), atol=1e-7
    )
    assert (abs(neg_grad[~active]) <= 0.1).all()
    assert 0 < active.sum() < len(FEATURES)
    assert list(result.selected) == list(result.coefficient != 0)
    expected_objective = (residuals**2).mean() / 2 + 0.1 * abs(weights) @ x.std(axis=0)
    assert result.objective[0] == pytest.approx(expected_objective)


def test_robust_model_approximately_minimises_mae(spark, data_dir):
    pdf = load_complete_readings_pdf(data_dir)
    result = modelling.fit_robust_load_model(spark, data_dir).toPandas()
    assert result.train_rows[0] == len(pdf)
    residuals = regression.residuals(pdf, extract_weights(result))
    assert result.mae_kw[0] == pytest.approx(abs(residuals).mean())
    assert result.mae_kw[0] <= 1.002 * regression.min_mean_absolute_error(pdf)


def test_additive_model_outperforms_least_squares_and_reloads(
    spark, learnable_dir, tmp_path
):
    pdf = load_complete_readings_pdf(learnable_dir).drop_duplicates("reading_id")
    train = pdf[pdf.read_at < FORECAST_CUTOFF]
    test = pdf[pdf.read_at >= FORECAST_CUTOFF]
    readings = folder.readings(spark, learnable_dir)
    model_path = f"{tmp_path}/model"
    predictions = forecasting.predict_nonlinear(readings, FORECAST_CUTOFF, model_path)
    result = predictions.toPandas()
    assert sorted(result.reading_id) == sorted(test.reading_id)
    linear_mae = abs(regression.residuals(test, ridge(train, penalty=0))).mean()
    assert abs(result.load_kw - result.predicted_load_kw).mean() < 0.9 * linear_mae

    reloaded = forecasting.additive_prediction(
        forecasting.load_additive(spark, model_path)
    )
    joined = predictions.join(readings.drop(LABEL), "reading_id")
    assert joined.where(F.col("predicted_load_kw") != reloaded).count() == 0


def test_forecast_outperforms_persistence_baseline(spark, learnable_dir):
    pdf = load_readings_pdf(learnable_dir).sort_values(["loaded_at", "reading_id"])
    latest = pdf.drop_duplicates(["meter_id", "read_at"], keep="last").dropna(
        subset="power_kw"
    )
    loads = (
        latest.groupby(["meter_id", latest.read_at.dt.floor("h")])
        .power_kw.mean()
        .to_dict()
    )
    expected = [
        (int(meter), hour.to_pydatetime(), load, loads[prev_key])
        for (meter, hour), load in loads.items()
        if hour >= FORECAST_CUTOFF
        and (prev_key := (meter, hour - pd.Timedelta(hours=1))) in loads
    ]
    forecasts = modelling.forecast_next_hour(spark, learnable_dir)
    assert_rows(forecasts.drop("forecast_kw"), expected)
    mse_exprs = (
        f"avg(pow(actual_kw - {column}, 2))"
        for column in ("forecast_kw", "previous_kw")
    )
    forecast_mse, baseline_mse = forecasts.selectExpr(*mse_exprs).first()
    assert forecast_mse < baseline_mse


def test_forecast_has_no_leakage_from_target_hour_or_later(spark, awkward_dir):
    readings = folder.readings(spark, awkward_dir)
    cutoff = rows.at(30 * 24 * 60)
    change_ts = f"TIMESTAMP_NTZ '{rows.at(60 * 24 * 60 + 300)}'"
    perturbed = readings.withColumn(
        "power_kw", F.expr(f"power_kw * IF(read_at >= {change_ts}, 9, 1)")
    )
    original, after_change = (
        forecasting.forecast_next_hour(df, cutoff)
        .where(f"hour_start <= {change_ts}")
        .drop("actual_kw")
        for df in (readings, perturbed)
    )
    assert to_tuples(original)
    assert_rows(after_change, to_tuples(original))


def test_forecast_falls_back_to_previous_hour_without_training_data(spark, awkward_dir):
    forecasts = forecasting.forecast_next_hour(
        folder.readings(spark, awkward_dir), rows.at(0)
    )
    assert forecasts.selectExpr("bool_and(forecast_kw = previous_kw)").first()[0]


def test_fault_risk_ranks_better_than_voltage_fluctuation_alone(spark, learnable_dir):
    readings = load_readings_pdf(learnable_dir).drop_duplicates("reading_id")
    risks = modelling.transformer_fault_risk(spark, learnable_dir).toPandas()
    result = risks.merge(readings[["reading_id", "read_at", "volt_fluct_pct"]])

    def mean_rank_of_faults(score_col):
        return result[score_col].rank()[result.transformer_fault == 1].mean()

    assert (result.read_at >= FORECAST_CUTOFF).all()
    assert result.fault_probability.between(0, 1).all()
    assert mean_rank_of_faults("fault_probability") > mean_rank_of_faults(
        "volt_fluct_pct"
    )
    assert 0.5 < result.fault_probability.mean() / result.transformer_fault.mean() < 2


def test_fault_risk_raises_without_positive_labels(spark, awkward_dir, tmp_path):
    fault_free_df = folder.readings(spark, awkward_dir).where("transformer_fault = 0")
    with pytest.raises(TooFewRowsError):
        forecasting.predict_fault_risk(
            fault_free_df, FORECAST_CUTOFF, f"{tmp_path}/models"
        )
