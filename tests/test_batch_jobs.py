"""Tests for batch job outputs and rerun behavior."""

import os
import re

import pytest

from kilowatch.errors import InputError
from kilowatch.plans import (
    archive_upkeep,
    csv_intake,
    evaluation,
    exploration,
    message_log,
    training,
)
from kilowatch.queries import folder
from tests.support import rows
from tests.support.compare import assert_matches_statement, assert_rows, to_tuples


def test_upsert_is_idempotent_and_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    readings_df = folder.readings(spark, awkward_dir)
    for batch_filter in ("reading_id >= 700", "reading_id < 900", "reading_id >= 700"):
        archive_upkeep.upsert_readings(readings_df.where(batch_filter), str(tmp_path))
    merged_df = archive_upkeep.read_merged(spark, str(tmp_path))
    assert_matches_statement(merged_df, "merge_corrected_readings", awkward_dir)
    null_key_df = (
        readings_df.where("meter_id IS NULL OR read_at IS NULL")
        .select("reading_id")
        .distinct()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("reading_id"),
        to_tuples(null_key_df),
    )


def test_upsert_can_be_retried_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def upsert(*batch):
        archive_upkeep.upsert_readings(
            rows.to_spark_df(spark, "meter_readings", batch), str(tmp_path)
        )

    def simulate_failure(*_):
        raise OSError("the machine was lost")

    correction = rows.reading(2, loaded=5, power_kw=None)
    upsert(rows.reading(1, power_kw=3.0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive_upkeep, "keep_last", simulate_failure)
        upsert(correction)
    upsert(correction)
    merged_df = archive_upkeep.read_merged(spark, str(tmp_path))
    assert_rows(merged_df.select("reading_id", "versions", "power_kw"), [(2, 2, None)])


def test_csv_import_is_idempotent(spark, awkward_dir, tmp_path):
    exports_df = folder.load_exports(spark, awkward_dir)
    paths = f"{tmp_path}/table", f"{tmp_path}/refused"
    csv_intake.import_exports(exports_df.where("export_id < 12"), *paths)
    imported_df = csv_intake.import_exports(exports_df, *paths)
    assert_matches_statement(imported_df, "import_csv_by_header", awkward_dir)
    no_timestamp_df = csv_intake.validate_headers(exports_df).where(
        "verdict IN ('empty', 'no_timestamp')"
    )
    assert_rows(
        spark.read.parquet(paths[1]),
        to_tuples(exports_df.join(no_timestamp_df, "export_id", "semi")),
    )


def test_decode_partitions_by_day_and_quarantines_corrupt_payloads(spark, tmp_path):
    # The last payload is corrupted on purpose.
    messages = [
        rows.message(1, "{}"),
        rows.message(2, "{}", received=60),
        rows.message(3, b"\xff{"),
    ]
    message_log.decode_to_table(
        rows.to_spark_df(spark, "meter_messages", messages), f"{tmp_path}/table"
    )
    partitions = sorted(
        path.name for path in (tmp_path / "table/outcome=decoded").iterdir()
    )
    assert partitions == ["received_day=2024-03-09", "received_day=2024-03-10"]
    quarantined_df = spark.read.parquet(f"{tmp_path}/table/outcome=quarantined")
    assert_rows(quarantined_df.select("message_id", "payload"), [(3, b"\xff{")])


@pytest.mark.parametrize("name", ["landing_batches", "lost_offset_ranges"])
def test_results_are_independent_of_offset_segment_size(spark, awkward_dir, name):
    result_df = getattr(message_log, name)(
        folder.messages(spark, awkward_dir), segment_offsets=7
    )
    assert_matches_statement(result_df, name, awkward_dir)


def test_backfill_overwrites_only_scored_months(spark, awkward_dir, tmp_path):
    readings_df = folder.readings(spark, awkward_dir)
    registry = folder.load_model_registry(spark, awkward_dir)
    initial_count = evaluation.backfill_predictions(
        readings_df, registry.version(3), str(tmp_path)
    ).count()
    april_df = readings_df.where("month(read_at) = 4")
    predictions_df = evaluation.backfill_predictions(
        april_df, registry.version(4), str(tmp_path)
    )
    assert predictions_df.count() == initial_count
    model_ids_df = predictions_df.selectExpr(
        "month(read_at) <=> 4", "model_id"
    ).distinct()
    assert_rows(model_ids_df, [(True, 4), (False, 3)])


def test_power_balance_is_exact_at_rounding_and_tolerance_boundaries(spark):
    readings = [
        rows.reading(1, voltage_v=200.9, current_a=5.0, power_kw=1.015, grid_kw=1.0),
        rows.reading(
            2, voltage_v=-200.9, current_a=5.0, power_kw=-1.015001, grid_kw=None
        ),
        rows.reading(3, voltage_v=1e9, current_a=1.0),
        rows.reading(
            4, voltage_v=999999999.9999999, current_a=999999999.0, solar_kw=None
        ),
    ]
    balance_df = archive_upkeep.power_balance(
        rows.to_spark_df(spark, "meter_readings", readings)
    )
    assert_rows(
        balance_df.drop("meter_id"),
        [
            (1, 1.005, 1.01, True, True),
            (2, -1.005, 0.0, False, None),
            (3, None, None, None, None),
            (4, 999999999e6, None, False, None),
        ],
    )


def test_explore_requires_timestamp_column(spark, awkward_dir, tmp_path):
    with pytest.raises(InputError, match="no time column"):
        exploration.explore(
            folder.readings(spark, awkward_dir).drop("read_at"), str(tmp_path)
        )


def test_explore_skips_analyses_with_missing_columns(
    spark, awkward_dir, tmp_path, caplog
):
    def build_report(*columns):
        readings_df = folder.readings(spark, awkward_dir).select("read_at", *columns)
        return exploration.explore(readings_df, str(tmp_path)).toPandas()

    assert list(
        build_report("power_kw", "wind_kw").query("section == 'correlation'").item
    ) == ["wind_kw"]
    assert "no numeric solar_kw column" in caplog.text
    assert set(build_report("wind_kw").section) == {
        "records",
        "count",
        "mean",
        "stddev",
        "min",
        "max",
    }
    assert "no numeric power_kw column" in caplog.text


@pytest.mark.parametrize(
    ("columns", "label"),
    [
        (["load", "consumption", "x"], "consumption"),
        (["Load", "x"], "x"),
        (["target"], "target"),
    ],
)
def test_choose_label_prefers_known_names_and_falls_back_to_last_column(columns, label):
    assert training.choose_label(columns) == label
