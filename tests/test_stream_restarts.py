"""Test that streaming jobs match single-batch results across micro-batches, restarts and replay."""

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from kilowatch.queries import folder
from kilowatch.storage import layers, scratch
from kilowatch.streaming import (
    activity,
    alerts,
    labelling,
    landing,
    live_tables,
    outliers,
    retraining,
    scoring,
)
from kilowatch.streaming.runner import finish
from tests.support.compare import assert_matches_statement, assert_rows, to_tuples
from tests.support.regression import fit_monthly_versions
from tests.support.rows import FileStreamFeed


def in_write_order(row):
    return row["modified_at"] or datetime.min, row["file_id"]


def delete_last_commit(checkpoint_dir: Path):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint_dir.glob("**/commits"):
        last_batch = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch)).unlink()
        (commits_dir / f".{last_batch}.crc").unlink(missing_ok=True)


@pytest.fixture
def bumpy_run(spark, awkward_dir, tmp_path, monkeypatch):
    """Provide a runner that feeds a job three micro-batches and returns its output path.

    The second batch is replayed after a simulated crash. For layered tables, the first two
    batches are compacted before the third.
    """
    monkeypatch.setattr(layers, "_FAN_IN", 2)

    def run_with_restarts(table_name, start_job, sort_key=None):
        rows = pq.read_table(folder.path(awkward_dir, table_name)).to_pylist()
        Random(0).shuffle(rows)
        if sort_key:
            rows.sort(key=sort_key)
        batch_size = len(rows) // 3
        feed = FileStreamFeed(tmp_path / "feed", table_name)
        output_dir = tmp_path / "output"
        checkpoint_dir = tmp_path / "checkpoint"

        def process_available_batches():
            queries = start_job(
                feed.stream(spark), str(output_dir), str(checkpoint_dir)
            )
            for query in queries if isinstance(queries, list) else [queries]:
                finish(query)

        feed.add(rows[:batch_size])
        feed.add(rows[batch_size : 2 * batch_size])
        process_available_batches()
        delete_last_commit(checkpoint_dir)
        feed.add(rows[2 * batch_size :])
        process_available_batches()
        process_available_batches()
        return str(output_dir)

    return run_with_restarts


def test_landing(spark, awkward_dir, bumpy_run):
    output_dir = bumpy_run("meter_messages", landing.start_landing)
    landed_df = landing.read_landing(spark, output_dir)
    assert_matches_statement(landed_df, "land_message_stream", awkward_dir)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [("plain", "score_message_stream"), ("bundle", "stream_score_with_cleaning")],
)
def test_scoring(spark, awkward_dir, bumpy_run, kind, statement):
    model = folder.load_model_registry(spark, awkward_dir).current(kind)
    output_dir = bumpy_run(
        "meter_messages", lambda df, *paths: scoring.start_scoring(df, model, *paths)
    )
    assert_matches_statement(
        scoring.read_predictions(spark, output_dir), statement, awkward_dir
    )


def test_rolling_scoring(spark, awkward_dir, bumpy_run):
    def start_job(df, *paths):
        return scoring.start_rolling_scoring(
            df, folder.path(awkward_dir, "load_models"), *paths
        )

    predictions_df = scoring.read_rolling_predictions(
        spark, bumpy_run("meter_messages", start_job)
    )
    assert_matches_statement(predictions_df, "stream_model_rollover", awkward_dir)


def test_live_readings(spark, awkward_dir, bumpy_run):
    output_dir = bumpy_run("meter_messages", live_tables.start_live_readings)
    readings_df = live_tables.read_live_readings(spark, output_dir)
    assert_matches_statement(readings_df, "stream_upsert_readings", awkward_dir)
    quarantined_pdf = spark.read.parquet(f"{output_dir}/quarantine").toPandas()
    assert quarantined_pdf.message_id.is_unique
    assert set(quarantined_pdf.reason) == {
        "empty_payload",
        "not_utf8",
        "not_a_json_object",
        "no_meter",
        "invalid_time",
    }


def test_window_load(spark, awkward_dir, bumpy_run):
    output_dir = bumpy_run("meter_messages", live_tables.start_window_load)
    windows_df = live_tables.read_window_load(spark, output_dir)
    assert_matches_statement(windows_df, "stream_window_load", awkward_dir)
    reasons = {
        row.reason for row in spark.read.parquet(f"{output_dir}/set_aside").collect()
    }
    assert {"too_late", "too_far_ahead"} <= reasons


def test_alert_log_leaves_no_scratch_files(
    spark, awkward_dir, bumpy_run, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    output_dir = bumpy_run("prediction_files", alerts.start_alert_log, in_write_order)
    assert list((tmp_path / "shared").iterdir()) == []
    alerts_df = alerts.read_alert_log(spark, output_dir)
    assert_matches_statement(alerts_df, "stream_alert_edges", awkward_dir)


def test_alert_chain(spark, awkward_dir, bumpy_run):
    model = folder.load_model_registry(spark, awkward_dir).current("plain")

    def start_job(df, *paths):
        return alerts.start_alert_chain(df, model, *paths)

    output_dir = bumpy_run("meter_messages", start_job)
    states_df = alerts.read_alert_states(spark, output_dir)
    assert_matches_statement(states_df, "messages_to_alerts", awkward_dir)


def test_outlier_detection_without_broadcast(spark, awkward_dir, bumpy_run):
    def start_job(df, *paths):
        limits = outliers.HistoryLimits(
            folder.readings(spark, awkward_dir), broadcast_bytes=0
        )
        return outliers.start_outlier_detection(df, limits, *paths)

    outliers_df = outliers.read_outliers(spark, bumpy_run("meter_messages", start_job))
    assert_matches_statement(outliers_df, "stream_outlier_watch", awkward_dir)


def test_load_profiles(spark, awkward_dir, bumpy_run):
    output_dir = bumpy_run("meter_readings", activity.start_load_profiles)
    profiles_df = activity.read_load_profiles(spark, output_dir)
    assert_matches_statement(profiles_df, "stream_load_profiles", awkward_dir)


@pytest.mark.parametrize(
    "order", [None, lambda row: (-row["shard_id"], row["shard_offset"])]
)
def test_sessions_from_shuffled_batches_and_lagging_shards(
    spark, awkward_dir, bumpy_run, order
):
    output_dir = bumpy_run("meter_messages", activity.start_sessions, order)
    sessions_df = activity.read_sessions(spark, output_dir)
    assert_matches_statement(sessions_df, "stream_meter_sessions", awkward_dir)


def test_labelling(spark, awkward_dir, bumpy_run, tmp_path):
    reports = pq.read_table(folder.path(awkward_dir, "observed_loads")).to_pylist()
    report_batches = iter([reports[:250], [], reports[250:]])
    loads_feed = FileStreamFeed(tmp_path / "loads", "observed_loads")

    def start_job(df, *paths):
        loads_feed.add(next(report_batches))
        return labelling.start_labelling(df, loads_feed.stream(spark), *paths)

    output_dir = bumpy_run("meter_messages", start_job)
    labelled_df = labelling.read_labelled_readings(spark, output_dir)
    assert_matches_statement(labelled_df, "stream_label_readings", awkward_dir)
    quarantined_df = (
        spark.read.parquet(f"{output_dir}/quarantine")
        .select("report.observation_id")
        .dropna()
    )
    null_key_reports = [
        row for row in reports if None in (row["meter_id"], row["read_at"])
    ]
    assert_rows(quarantined_df, [(row["observation_id"],) for row in null_key_reports])


def test_reporting_counts(spark, awkward_dir, bumpy_run):
    output_dir = bumpy_run("meter_messages", activity.start_reporting_counts)
    expected_df = activity.hourly_reporting(folder.messages(spark, awkward_dir))
    assert_rows(
        activity.read_reporting_counts(spark, output_dir), to_tuples(expected_df)
    )


def test_monthly_refits(spark, awkward_dir, bumpy_run):
    output_dir = bumpy_run("meter_readings", retraining.start_monthly_refits)
    versions_df = retraining.read_monthly_versions(spark, output_dir)
    assert_rows(versions_df, fit_monthly_versions(awkward_dir), 1e-8)
