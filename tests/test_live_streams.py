"""Tests for long-running streams, their sources, and their handling of changes at runtime."""

import json
import os
import signal
from collections import Counter
from datetime import timedelta
from functools import partial
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from kilowatch.errors import ModelError, SettingsError
from kilowatch.fields import FEATURES, PREDICTION_FIELD, TIME_FIELD, WIRE_NAMES
from kilowatch.models.linear import LinearModel
from kilowatch.models.registry import read_registry
from kilowatch.plans.drift import significant_stability_index
from kilowatch.plans.message_log import encode_readings
from kilowatch.queries import folder
from kilowatch.sources.folders import stream_folders
from kilowatch.sources.topics import Topic, from_kafka_records
from kilowatch.streaming import (
    activity,
    alerts,
    landing,
    live_tables,
    retraining,
    scoring,
)
from kilowatch.streaming.json_log import read_quarantine
from kilowatch.streaming.runner import (
    finish,
    run_until_stopped,
    start_foreach_batch,
    stop_gracefully,
    write_batch_once,
)
from tests.support.compare import assert_rows
from tests.support.rows import (
    FileStreamFeed,
    at,
    message,
    payload,
    prediction,
    prediction_file,
    reading,
    saved_model,
)

ZERO_INTERVAL = timedelta(0)
POWER_MODEL = LinearModel(tuple(float(name == "power_kw") for name in FEATURES), 0.0)


@pytest.fixture
def topic(tmp_path):
    return FileStreamFeed(tmp_path / "topic", "meter_messages")


@pytest.fixture
def sink(tmp_path):
    return f"{tmp_path}/output", f"{tmp_path}/checkpoint"


def sent(message_id, power=1.0):
    return message(message_id, payload(message_id, power_kw=power), received=message_id)


def test_kafka_options():
    assert Topic("kafka://a:9092,b:9092/meters", "latest", 20).kafka_options(8) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "meters",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "20",
    }
    with pytest.raises(SettingsError):
        Topic("kafka://a:9092").kafka_options(8)
    with pytest.raises(SettingsError):
        Topic("kafka://a:9092/meters", "yesterday")


def test_converts_kafka_records_to_messages(spark):
    records = spark.sql(
        """SELECT binary(key) AS key, binary('{}') AS value, partition, 5L AS offset,
                  TIMESTAMP '2024-03-09 23:00:00Z' AS timestamp
           FROM VALUES ('17', 0), ('gateway', 2), (NULL, 1) AS records(key, partition)"""
    )
    expected = [(5, 17, 0, 5, at(0), b"{}"), (2 * 2**48 + 5, None, 2, 5, at(0), b"{}")]
    expected += [(2**48 + 5, 0, 1, 5, at(0), b"{}")]
    assert_rows(from_kafka_records(records), expected)


def test_starting_at_latest_skips_backlog_and_resumes_from_checkpoint(
    spark, topic, sink
):
    def start_query():
        messages = Topic(topic.path, "latest").open(spark, sink[1])
        return scoring.start_scoring(messages, POWER_MODEL, *sink, ZERO_INTERVAL)

    topic.add([sent(1)])
    query = start_query()
    topic.add([sent(2)])
    query.processAllAvailable()
    stop_gracefully(query)
    topic.add([sent(3)])
    query = start_query()
    query.processAllAvailable()
    stop_gracefully(query)
    assert_rows(
        scoring.read_predictions(spark, sink[0]).select("message_id"), [(2,), (3,)]
    )


@pytest.mark.parametrize(("as_of", "expected"), [(None, [3, 4]), (at(2), [2, 3, 4])])
def test_starting_position_is_resolved_once_with_large_lookups(
    spark, topic, sink, large_lookups, as_of, expected
):
    backdated = message(3, payload(), received=0), message(
        4, payload(), received=0, shard=1
    )
    for batch in ([sent(1), sent(2)], backdated):
        topic.add(batch)
        messages = Topic(topic.path, "latest", as_of=as_of).open(spark, sink[1])
        finish(scoring.start_scoring(messages, POWER_MODEL, *sink))
    assert_rows(
        scoring.read_predictions(spark, sink[0]).select("message_id"), zip(expected)
    )


def test_jsonl_source_preserves_line_order(spark, sink, tmp_path):
    meter_dir = tmp_path / "lines/7"
    meter_dir.mkdir(parents=True)
    (meter_dir / "backlog.json").write_text(payload(9, power_kw=9.0))
    os.utime(meter_dir / "backlog.json", (1e9, 1e9))
    messages = Topic(f"jsonl:{meter_dir.parent}", "latest").open(spark, sink[1])
    # The last line is corrupted on purpose.
    versions = "".join(
        payload(1, power_kw=float(power)) + "\r\n\n" for power in range(20)
    )
    (meter_dir / "new.json").write_bytes(versions.encode() + b'{"a": "\xff"}')
    finish(live_tables.start_live_readings(messages, *sink))
    readings = live_tables.read_live_readings(spark, sink[0])
    assert_rows(readings.select("meter_id", "read_at", "power_kw"), [(7, at(1), 19.0)])
    assert spark.read.parquet(f"{sink[0]}/quarantine").count() == 1


def test_stream_recovers_after_source_data_expires(spark, topic, sink):
    def fail_batch(*_):
        raise RuntimeError("stopped before the batch was written")

    expiring_file = topic.add([sent(1)])
    with pytest.raises(Exception, match="stopped before"):
        finish(
            start_foreach_batch(
                Topic(topic.path).open(spark, sink[1]), fail_batch, sink[1], None
            )
        )
    expiring_file.unlink()
    topic.add([sent(2)])
    finish(
        scoring.start_scoring(
            Topic(topic.path).open(spark, sink[1]), POWER_MODEL, *sink
        )
    )
    assert_rows(scoring.read_predictions(spark, sink[0]).select("message_id"), [(2,)])


def test_sigterm_stops_stream_after_current_batch_commits(spark, topic, sink, tmp_path):
    def signal_and_write(batch_df, _):
        os.kill(os.getpid(), signal.SIGTERM)
        batch_df.write.parquet(sink[0])

    topic.add([sent(1)])
    query = start_foreach_batch(
        topic.stream(spark), signal_and_write, sink[1], timedelta(seconds=5)
    )
    run_until_stopped(query)
    assert not query.isActive
    assert (tmp_path / "checkpoint/commits/0").exists()


def test_landing_respects_lines_per_file_and_quarantines_bad_payloads(
    spark, topic, sink, tmp_path
):
    # The bytes are corrupted on purpose.
    topic.add([*map(sent, range(45)), message(90, b"\xff\x00{"), message(91, None)])
    finish(landing.start_landing(topic.stream(spark), *sink, lines_per_file=20))
    files = (tmp_path / "output/outcome=landed").glob("part-*")
    assert sorted(len(file.read_text().splitlines()) for file in files) == [5, 20, 20]
    quarantined = read_quarantine(spark, sink[0]).select(
        "message_id", "reason", "payload"
    )
    assert_rows(
        quarantined, [(90, "not_utf8", b"\xff\x00{"), (91, "empty_payload", None)]
    )


def test_predictions_are_written_with_wire_field_names(spark, topic, sink, tmp_path):
    topic.add([sent(1, power=3.5)])
    finish(scoring.start_scoring(topic.stream(spark), POWER_MODEL, *sink))
    (file,) = (tmp_path / "output/outcome=scored").glob("*.json")
    record = json.loads(file.read_text("utf-8"))
    assert {TIME_FIELD, *(WIRE_NAMES[name] for name in FEATURES)} <= record.keys()
    assert record[PREDICTION_FIELD] == 3.5


@pytest.mark.parametrize(
    "model",
    [LinearModel((1.0,), 0.0), LinearModel((1.0,) * 14, 0.0, features=FEATURES[::-1])],
)
def test_rejects_model_with_mismatched_features_before_stream_starts(
    spark, topic, sink, model
):
    with pytest.raises(ModelError):
        scoring.start_scoring(topic.stream(spark), model, *sink)
    assert not spark.streams.active


def test_running_stream_loads_new_model_versions(spark, topic, sink, tmp_path, caplog):
    models = FileStreamFeed(tmp_path / "models", "load_models")
    query = scoring.start_rolling_scoring(
        topic.stream(spark), models.path, *sink, ZERO_INTERVAL
    )
    topic.add([sent(1)])
    query.processAllAvailable()
    invalid_model = saved_model(9, 3, cleaning=[])
    models.add([saved_model(7, 0), saved_model(8, 3, intercept=5.0), invalid_model])
    topic.add([sent(2), sent(3)])
    query.processAllAvailable()
    stop_gracefully(query)
    predictions = scoring.read_rolling_predictions(spark, sink[0]).drop(
        "meter_id", "received_at"
    )
    assert_rows(predictions, [(1, None, None), (2, 7, 1.0), (3, 8, 6.0)])
    assert "model 9 is rejected" in caplog.text


def test_late_message_updates_state_of_running_alert_chain(spark, topic, sink):
    queries = alerts.start_alert_chain(
        topic.stream(spark), POWER_MODEL, *sink, ZERO_INTERVAL
    )

    def process_messages(*messages):
        topic.add(messages)
        for query in queries:
            query.processAllAvailable()
        return alerts.read_alert_states(spark, sink[0])

    try:
        assert_rows(
            process_messages(sent(1, 12.0), sent(200, 11.0)),
            [(1, 2, at(200), 11.0, True, 1)],
        )
        assert_rows(process_messages(sent(100, 10.0)), [(1, 3, at(200), 11.0, True, 2)])
    finally:
        for query in queries:
            stop_gracefully(query)


def test_batch_without_valid_records_leaves_view_unchanged(spark, sink, tmp_path):
    feed = FileStreamFeed(tmp_path / "files", "prediction_files")

    def ingest_and_list_output(file):
        feed.add([file])
        finish(live_tables.start_dashboard_view(feed.stream(spark), *sink, None))
        return set((tmp_path / "output").glob("**/*.parquet"))

    before = ingest_and_list_output(prediction_file(1, prediction(0, 1.0)))
    assert (
        before and ingest_and_list_output(prediction_file(2, "not a record")) == before
    )


def test_view_read_applies_row_limit_set_at_write_time(spark, sink, tmp_path):
    feed = FileStreamFeed(tmp_path / "files", "prediction_files")
    for minute in (3, 1, 2):
        feed.add([prediction_file(minute, prediction(minute, 1.0))])
    finish(
        live_tables.start_dashboard_view(feed.stream(spark), *sink, None, row_limit=2)
    )
    view = live_tables.read_dashboard_view(spark, sink[0])
    assert_rows(view.select("read_at", "newest_rank"), [(at(3), 1), (at(2), 2)])


def test_message_arriving_days_late_merges_two_sessions(spark, topic, sink):
    for minute in (1, 11, 9000, 9001, 6):
        topic.add([sent(minute)])
    finish(activity.start_sessions(topic.stream(spark), *sink))
    sessions = activity.read_sessions(spark, sink[0]).select(
        "first_at", "last_at", "messages"
    )
    assert_rows(sessions, [(at(1), at(11), 3), (at(9000), at(9001), 2)])


@pytest.mark.parametrize(
    ("start", "expected"), [("earliest", [1, 2, 3]), ("latest", [2, 3])]
)
def test_landing_ingests_month_old_file_added_after_restart(
    spark, topic, sink, start, expected
):
    for message_id, days_old in [(1, 0), (2, 0), (3, 31)]:
        topic.add([sent(message_id)], days_old)
        finish(
            landing.start_landing(Topic(topic.path, start).open(spark, sink[1]), *sink)
        )
    assert_rows(
        landing.read_landing(spark, sink[0]).select("message_id"), zip(expected)
    )


def test_landed_record_is_original_payload_plus_metadata(spark, topic, sink, tmp_path):
    topic.add([message(5, payload(1, power_kw=3.5), meter_id=7)])
    finish(landing.start_landing(topic.stream(spark), *sink))
    (file,) = (tmp_path / "output/outcome=landed").glob("part-*")
    record = json.loads(file.read_text("utf-8"))
    assert record.pop("_message").items() >= {"message_id": 5, "meter_id": 7}.items()
    assert record == json.loads(payload(1, power_kw=3.5))


def rows_by_file(root):
    return {
        path: pq.ParquetFile(path).read().to_pylist()
        for path in root.glob("**/*.parquet")
    }


@pytest.mark.parametrize(
    ("table", "start"),
    [
        ("meter_messages", live_tables.start_live_readings),
        ("meter_messages", live_tables.start_window_load),
        ("meter_messages", activity.start_sessions),
        (
            "meter_messages",
            lambda df, *paths: alerts.start_alert_chain(df, POWER_MODEL, *paths)[-1],
        ),
        ("prediction_files", partial(live_tables.start_dashboard_view, interval=None)),
        ("prediction_files", alerts.start_alert_log),
    ],
)
def test_single_meter_batch_does_not_rewrite_other_meters(
    spark, tmp_path, table, start
):
    feed = FileStreamFeed(tmp_path / "feed", table)
    job_dir = tmp_path / "job"

    def ingest_and_snapshot(meter_ids, minute):
        if table == "meter_messages":
            body = payload(minute, power_kw=12.0)
            feed.add(
                message(100 * minute + meter, body, meter, minute)
                for meter in meter_ids
            )
        else:
            line = prediction(minute, 12.0)
            feed.add(
                prediction_file(100 * minute + m, line, meter_id=m) for m in meter_ids
            )
        finish(start(feed.stream(spark), f"{job_dir}/output", f"{job_dir}/checkpoint"))
        return rows_by_file(job_dir)

    before = ingest_and_snapshot(range(20), 1)
    after = ingest_and_snapshot([7], 2)
    assert before.items() <= after.items()
    assert {
        row["meter_id"] for path in after.keys() - before for row in after[path]
    } == {7}


@pytest.mark.parametrize("batch_size", [1, 10, None])
def test_alerts_are_independent_of_batch_size_with_tied_mtimes(
    spark, sink, tmp_path, batch_size
):
    meter_dir = tmp_path / "files/7"
    meter_dir.mkdir(parents=True)
    for minute in Random(1).sample(range(14), 14):
        file = meter_dir / f"part-{minute:02d}.json"
        file.write_text(prediction(minute, 12.0 if minute % 2 else 3.0))
        os.utime(file, (1e9, 1e9 + minute // 12))
    finish(
        alerts.start_alert_log(
            stream_folders(spark, str(meter_dir.parent), batch_size), *sink
        )
    )
    alert_log = alerts.read_alert_log(spark, sink[0]).select("alert_no", "read_at")
    assert_rows(alert_log, enumerate(map(at, range(1, 14, 2)), start=1))


def test_drift_retrains_once_and_promotes_better_model(
    spark, awkward_dir, topic, sink, tmp_path
):
    archive = folder.path(awkward_dir, "meter_readings")
    models = FileStreamFeed(tmp_path / "models", "load_models")
    models.add([saved_model(1, intercept=5.0)])

    def run_drift_monitor():
        finish(
            retraining.start_drift_monitor(
                topic.stream(spark), archive, models.path, *sink
            )
        )
        return (
            retraining.read_drift_decisions(spark, sink[0])
            .orderBy("batch_no")
            .collect()
        )

    replayed = encode_readings(spark.read.parquet(archive)).collect()
    topic.add(message(row.reading_id, row.payload) for row in replayed)
    for count in (150, 150, 300):
        topic.add(sent(message_id, power=25.0) for message_id in range(count))
    baseline, drifted, awaiting = run_drift_monitor()
    assert (baseline.action, baseline.drifted_columns) == ("no_drift", "")
    assert (drifted.action, drifted.drifted_columns) == ("promoted", "power_kw")
    assert drifted.live_values == 300
    assert drifted.candidate_rmse_kw < drifted.serving_rmse_kw
    assert awaiting.action == "awaiting_readings"

    topic.add(sent(message_id, power=25.0) for message_id in range(300))
    assert run_drift_monitor()[-1].action == "awaiting_readings"
    assert (
        read_registry(spark, models.path).current().model_id
        == drifted.promoted_model_id
        == 2
    )


def test_promotion_is_logged_once_on_batch_replay(
    spark, topic, sink, tmp_path, monkeypatch
):
    archive = FileStreamFeed(tmp_path / "archive", "meter_readings")
    models = f"{tmp_path}/models"

    def ingest_and_run_monitor(reading_ids):
        archive.add(
            reading(i, power_kw=i % 7, load_kw=i % 7 + i % 2) for i in reading_ids
        )
        topic.add(sent(message_id, power=25.0) for message_id in range(300))
        finish(
            retraining.start_drift_monitor(
                topic.stream(spark), archive.path, models, *sink
            )
        )

    def crash_before_logging(rows, output, *args):
        if output == sink[0]:
            raise OSError("the machine was lost")
        write_batch_once(rows, output, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="machine was lost"
    ):
        patch.setattr(retraining, "write_batch_once", crash_before_logging)
        ingest_and_run_monitor(range(500))
    ingest_and_run_monitor([500])
    ingest_and_run_monitor(range(501, 700))
    decisions = retraining.read_drift_decisions(spark, sink[0])
    expected = [(0, "promoted", 1), (1, "awaiting_readings", None), (2, "kept", None)]
    assert_rows(decisions.select("batch_no", "action", "promoted_model_id"), expected)
    assert read_registry(spark, models).next_id() == 2


@pytest.mark.parametrize("archive_values", [2_000, 10**7, 10**12])
@pytest.mark.parametrize(
    "shares", [[0, 0, 21, 29, 29, 21, 0, 0], [0.1, 2, 14, 34, 34, 14, 2, 0.1]]
)
def test_small_windows_report_drift_only_on_distribution_shift(archive_values, shares):
    rng, shares = np.random.default_rng(1), np.array(shares) / sum(shares)

    def sample(size, probabilities):
        return Counter(dict(enumerate(rng.multinomial(size, probabilities).tolist())))

    baseline = sample(archive_values, shares)
    assert not any(
        significant_stability_index(baseline, sample(200, shares)) for _ in range(2000)
    )
    assert all(
        significant_stability_index(baseline, sample(200, np.roll(shares, 1))) > 0.1
        for _ in range(50)
    )
