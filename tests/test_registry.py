import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from kilowatch.errors import NoModelError
from kilowatch.fields import FEATURES, LABEL, PREDICTION_FIELD
from kilowatch.models.linear import LinearModel
from kilowatch.models.registry import from_spark_ml, read_registry, save_model
from kilowatch.plans.evaluation import compare_models
from kilowatch.plans.training import fit_archive
from kilowatch.queries import folder
from kilowatch.queries.catalog import all_queries
from kilowatch.sources.archive import drop_incomplete_rows
from kilowatch.streaming.scoring import score_as_of_receipt, score_messages
from tests.support.awkward import write_empty_folder
from tests.support.compare import assert_rows, to_tuples
from tests.support.rows import (
    FileStreamFeed,
    at,
    cleaning_entries,
    to_spark_df,
    message,
    saved_model,
)

INVALID_MODEL_OVERRIDES = [
    {"feature_names": None},
    {"feature_names": saved_model(0)["feature_names"][::-1]},
    {"coefficients": None},
    {"coefficients": [1.0] * 13},
    {"coefficients": [math.nan] * 14},
    {"intercept": None},
    {"intercept": math.inf},
    {"cleaning": []},
    {"cleaning": [None] * 15},
    {"cleaning": cleaning_entries()[1:]},
    {"cleaning": cleaning_entries(fill=None)},
    {"cleaning": cleaning_entries(low=99.0)},
    {"cleaning": cleaning_entries(spread=0.0)},
]


@pytest.fixture
def models(tmp_path):
    return FileStreamFeed(tmp_path / "models", "load_models")


def test_current_returns_latest_valid_model_of_requested_kind(spark, models):
    invalid = [
        saved_model(100 + i, 99, **overrides)
        for i, overrides in enumerate(INVALID_MODEL_OVERRIDES)
    ]
    valid = [saved_model(9, 1), saved_model(3, 2), saved_model(2, 2)]
    models.add([*invalid, *valid, saved_model(1, 3, cleaning=cleaning_entries())])
    registry = read_registry(spark, models.path)
    assert registry.rejected().keys() == {model["model_id"] for model in invalid}
    assert [registry.current(kind).model_id for kind in ("plain", "bundle", "any")] == [
        3,
        1,
        1,
    ]


def test_current_raises_for_missing_model_kind(spark, models):
    models.add([saved_model(1)])
    with pytest.raises(NoModelError, match="bundle"):
        read_registry(spark, models.path).current("bundle")


def test_newer_invalid_versions_are_logged_when_skipped(spark, models, caplog):
    models.add(
        [saved_model(1, intercept=None), saved_model(2), saved_model(3, cleaning=[])]
    )
    assert read_registry(spark, models.path).current().model_id == 2
    assert (
        "model 3 is rejected: its cleaning" in caplog.text
        and "model 1" not in caplog.text
    )


def test_scoring_and_saving_work_with_large_registry(spark, models):
    models.add(saved_model(i, i, intercept=float(i)) for i in range(10_001))
    messages = to_spark_df(spark, "meter_messages", [message(1, "{}", received=9000.5)])
    registry = read_registry(spark, models.path)
    assert (
        score_messages(messages, registry.current()).first()[PREDICTION_FIELD] == 10_000
    )
    serving_models = registry.in_service(at(8999.5), at(9001))
    assert [model.model_id for model in serving_models] == [8999, 9000, 9001]
    assert (
        score_as_of_receipt(messages, serving_models).first()[PREDICTION_FIELD] == 9000
    )
    assert (
        save_model(spark, LinearModel((1.0,) * 14, 0.0), models.path).model_id == 10_001
    )


@pytest.mark.parametrize("per_pass", [2, 3])
def test_model_comparison_is_independent_of_page_size(
    spark, awkward_dir, models, per_pass
):
    models.add(saved_model(i, -i, intercept=float(i)) for i in (7, -1, 3, 4))
    models.add([saved_model(5, intercept=None)])
    readings = folder.readings(spark, awkward_dir)
    registry = read_registry(spark, models.path)
    assert max(map(len, registry.usable_pages(per_pass))) == per_pass
    single_pass_df = compare_models(readings, registry)
    assert single_pass_df.filter("rmse_kw > 0").count() == 4
    assert_rows(compare_models(readings, registry, per_pass), to_tuples(single_pass_df))


def test_reloaded_bundle_matches_original_predictions(spark, awkward_dir, models):
    models.add([saved_model(41)])
    readings = folder.readings(spark, awkward_dir)
    bundle, _ = fit_archive(readings)
    save_model(spark, bundle, models.path)
    reloaded = read_registry(spark, models.path).current()
    assert (reloaded.model_id, reloaded.cleaning) == (42, bundle.cleaning)
    assert readings.filter(reloaded.prediction() != bundle.prediction()).count() == 0


def test_imported_spark_ml_model_matches_original_predictions(
    spark, awkward_dir, tmp_path
):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = assembler.transform(
        drop_incomplete_rows(folder.readings(spark, awkward_dir))
    )
    original = LinearRegression(labelCol=LABEL, regParam=0.1).fit(vectors)
    original.save(f"{tmp_path}/model")
    actual = vectors.select(
        "reading_id", from_spark_ml(f"{tmp_path}/model").prediction()
    )
    assert_rows(
        actual,
        to_tuples(original.transform(vectors).select("reading_id", "prediction")),
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_sweep",
        "apply_saved_cleaning",
        "messages_to_alerts",
        "model_error_slices",
        "replay_landed_to_dashboard",
        "score_archive",
        "score_live_topic",
        "score_message_stream",
        "stream_score_with_cleaning",
        "train_serve_skew",
    ],
)
def test_query_logs_missing_model_and_returns_no_rows(spark, tmp_path, caplog, name):
    data_dir = write_empty_folder(tmp_path, with_models=False)
    assert all_queries()[name](spark, data_dir).count() == 0
    assert "no usable model" in caplog.text
