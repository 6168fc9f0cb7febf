"""End-to-end tests that run the jobs through the CLI on real CSV and JSON files."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kilowatch import cli
from kilowatch.models.registry import read_registry
from kilowatch.operators.cleaning import clean
from kilowatch.plans.exploration import explore
from kilowatch.queries import folder
from kilowatch.session import session_settings
from kilowatch.sources.csv_files import (
    RECORD_COLUMNS,
    read_inferred_csv,
    read_standard_files,
    parse_standard_exports,
)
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
from kilowatch.streaming.scoring import read_predictions
from tests.support.compare import assert_matches_statement, assert_rows, to_tuples
from tests.support.rows import (
    FileStreamFeed,
    export,
    message,
    observation,
    payload,
    reading,
    saved_model,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing `@` with the test's temp directory."""
    return lambda command: cli.main(
        command.replace("@", str(tmp_path)).split(), lambda *_: spark
    )


@pytest.fixture
def csv_folder(awkward_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for row in pq.read_table(folder.path(awkward_dir, "csv_exports")).to_pylist():
        (raw_dir / f"{row['export_id']}.csv").write_bytes(row["content"].encode())
    return str(raw_dir)


@pytest.fixture
def small_inputs(tmp_path):
    readings = (
        reading(i, i % 3 or None, i, power_kw=i / 10, load_kw=i / 9) for i in range(60)
    )
    messages = (message(i, payload(power_kw=50.0)) for i in range(200))
    FileStreamFeed(tmp_path / "archive", "meter_readings").add(readings)
    FileStreamFeed(tmp_path / "topic", "meter_messages").add(messages)
    FileStreamFeed(tmp_path / "models", "load_models").add([saved_model(1)])
    FileStreamFeed(tmp_path / "loads", "observed_loads").add([observation(1, 48.0)])
    FileStreamFeed(tmp_path / "exports", "csv_exports").add(
        [export(1, "Timestamp,load\n,1")]
    )


def test_every_job_supports_help(capsys):
    for job in (*cli.batch_jobs.JOBS, *cli.stream_jobs.JOBS):
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--checkpoint" in capsys.readouterr().out


def test_conf_options_are_passed_to_spark_session(spark):
    captured_settings = {}

    def create_session(_, settings):
        captured_settings.update(settings)
        return spark

    cli.main(
        "query --name nothing --data-dir . --conf a=1 --conf b=x=y".split(),
        create_session,
    )
    assert captured_settings == {"a": "1", "b": "x=y"}


def test_cleaning_with_saved_params_matches_direct_cleaning(
    spark, run, awkward_dir, tmp_path
):
    table_path = folder.path(awkward_dir, "meter_readings")
    assert run(f"fit-cleaning --table {table_path} --figures @/figures") == 0
    assert (
        run(
            f"apply-cleaning --table {table_path} --figures @/figures --cleaned @/cleaned"
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cleaned"),
        to_tuples(clean(spark.read.parquet(table_path))),
    )


def test_encoded_history_replays_through_scoring_job(
    spark, run, small_inputs, tmp_path
):
    assert run("encode --readings @/archive --output @/replay") == 0
    score_command = "score --source jsonl:@/replay --start earliest --models @/models"
    assert (
        run(f"{score_command} --output @/scored --checkpoint @/checkpoint --drain") == 0
    )
    scored_df = read_predictions(spark, f"{tmp_path}/scored")
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    expected = to_tuples(archive_df.select("meter_id", "read_at", "power_kw"))
    assert_rows(scored_df.select("meter_id", "read_at", "predicted_load_kw"), expected)


def test_csv_files_match_parsed_exports_when_split_across_partitions(
    spark, awkward_dir, csv_folder
):
    expected = parse_standard_exports(folder.load_exports(spark, awkward_dir)).records
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records = read_standard_files(spark, csv_folder).records
        assert_rows(
            records.select(*RECORD_COLUMNS), to_tuples(expected.select(*RECORD_COLUMNS))
        )


def test_explore_falls_back_to_raw_csv_until_cleaned_data_exists(
    spark, run, csv_folder, tmp_path, capsys
):
    explore_command = (
        f"explore --cleaned @/cleaned --raw {csv_folder} --output @/results"
    )
    assert run(explore_command) == 0
    assert "source: raw" in capsys.readouterr().out
    assert run(f"clean --raw {csv_folder} --cleaned @/cleaned") == 0
    assert run(explore_command) == 0
    assert "source: cleaned" in capsys.readouterr().out

    quarantined_rows = spark.read.parquet(f"{tmp_path}/cleaned/_set_aside").collect()
    assert {"8.csv", "9.csv", "10.csv"} <= {
        Path(row.file_name).name for row in quarantined_rows
    }
    (hourly_csv,) = (tmp_path / "results/hourly_load").glob("*.csv")
    hours = [line.split(",")[0] for line in hourly_csv.read_text().splitlines()]
    assert hours == ["", *sorted(hours[1:], key=int)]
    assert len(list((tmp_path / "results").glob("*/*.csv"))) == 3


def test_train_on_csv_with_inferred_schema(spark, run, tmp_path):
    lines = (f"{3 * i + i % 5},{i},x,{i % 5}.0" for i in range(200))
    (tmp_path / "site.csv").write_text(
        "\n".join(["consumption,No. of units,note,heat", *lines])
    )
    command = (
        "train --layout inferred --raw @/site.csv --cleaned @/cleaned --models @/models"
    )
    assert run(command) == run(command) == 0
    columns = {"features": ["No. of units", "heat"], "label": "consumption"}
    [(first_model, second_model)] = read_registry(
        spark, f"{tmp_path}/models", **columns
    ).usable_pages(10)
    assert first_model.coefficients == pytest.approx(second_model.coefficients)
    assert first_model.coefficients[0] == pytest.approx(0.91, abs=0.01)


def test_train_without_numeric_features_reports_error(run, tmp_path, capsys):
    (tmp_path / "site.csv").write_text("note,load\nx,1.5\n")
    assert (
        run("train --layout inferred --raw @/site.csv --cleaned @/c --models @/m") == 1
    )
    assert "no numeric feature" in capsys.readouterr().err


def test_inferred_csv_unions_by_name_and_parses_mixed_timestamp_formats(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "Timestamp,Voltage (V),Current (A),serial\n2024-01-01 00:15,230,5.5,3000000000\n,,,\n"
    )
    (tmp_path / "b.csv").write_text(
        '\nCurrent (A),"Site, name",Voltage (V),Timestamp\n'
        '7,"x, y",229,2024-01-03\n8,z,228,2024-03-10T04:30+02:00\n9,z,227,yesterday\n'
    )
    records = read_inferred_csv(spark, str(tmp_path)).records
    names, types = zip(*records.dtypes)
    assert names == ("read_at", "voltage_v", "current_a", "serial", "Site, name")
    assert types == ("timestamp_ntz", "int", "double", "bigint", "string")
    expected = [
        (datetime(2024, 1, 1, 0, 15), 230, 5.5, 3_000_000_000, None),
        (None,) * 5,
        (datetime(2024, 1, 3), 229, 7.0, None, "x, y"),
        (datetime(2024, 3, 10, 2, 30), 228, 8.0, None, "z"),
        (None, 227, 9.0, None, "z"),
    ]
    assert_rows(records, expected)
    report_df = explore(records, f"{tmp_path}/_results")
    maxima_df = report_df.filter("section = 'max' AND item RLIKE '^[sS]'")
    assert_rows(maxima_df.select("value", "text"), [(3e9, None), (None, "z")])


@pytest.fixture
def fleet_topic(tmp_path):
    FileStreamFeed(tmp_path / "models", "load_models").add([saved_model(1)])
    FileStreamFeed(tmp_path / "topic", "meter_messages").add(
        [
            message(1, payload(1, power_kw=3.0), meter_id=7),
            message(2, payload(2, power_kw=12.0), meter_id=7),
            message(3, payload(1, power_kw=4.0), meter_id=8),
            message(4, "{"),
            message(5, payload(1, power_kw=99.0), meter_id=None),
        ]
    )
    return [(7, 3.0), (7, 12.0), (8, 4.0)]


@pytest.mark.parametrize(
    "score", ["score", "score --folder-per-meter", "score-rolling", "score-and-alert"]
)
def test_topic_to_dashboard_end_to_end(spark, run, fleet_topic, tmp_path, score):
    source_args = "--source @/topic --start earliest --models @/models"
    assert run(f"{score} {source_args} --output @/files --checkpoint @/1 --drain") == 0
    predictions_arg = "--predictions @/files" + "/predictions" * (
        score == "score-and-alert"
    )
    assert (
        run(
            f"refresh {predictions_arg} --output @/dashboard --refreshed-at 2024-03-10T03:00:00.5+01"
        )
        == 0
    )
    assert run(f"compact {predictions_arg} --output @/history") == 0
    assert (
        run(f"keep-view {predictions_arg} --output @/kept --checkpoint @/2 --drain")
        == 0
    )
    assert run("snapshot --of keep-view --folder @/kept --output @/view") == 0
    assert (
        run(f"log-alerts {predictions_arg} --output @/log --checkpoint @/3 --drain")
        == 0
    )

    def read_table(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}").select("meter_id", *columns)

    alert_states = read_table("dashboard/alerts", "alert_active", "alert_updated_at")
    assert_rows(
        alert_states,
        [(7, True, "2024-03-10T02:00:00"), (8, False, "2024-03-10T02:00:00")],
    )
    assert_rows(read_table("view", "predicted_load_kw"), fleet_topic)
    assert_rows(
        read_table("history", "predicted_load_kw"), [*fleet_topic, (None, 99.0)]
    )
    assert_rows(read_table("log", "load_kw"), [(7, 12.0)])


def test_replaying_landed_files_matches_direct_scoring(
    spark, run, fleet_topic, tmp_path
):
    assert run("land --source @/topic --output @/landed --checkpoint @/1 --drain") == 0
    for name, source in [("direct", "@/topic"), ("replayed", "jsonl:@/landed")]:
        score_command = f"score --source {source} --start earliest --models @/models"
        assert (
            run(
                f"{score_command} --output @/{name} --checkpoint @/{name}-progress --drain"
            )
            == 0
        )
    rebuild_command = "rebuild --landing @/landed --models @/models --output @/rebuilt"
    assert run(rebuild_command) == run(rebuild_command) == 0

    expected = to_tuples(read_predictions(spark, f"{tmp_path}/direct"))
    for name in ("replayed", "rebuilt/predictions"):
        assert_rows(read_predictions(spark, f"{tmp_path}/{name}"), expected)
    view_df = spark.read.parquet(f"{tmp_path}/rebuilt/view")
    assert_rows(view_df.select("meter_id", "predicted_load_kw"), fleet_topic)


@pytest.mark.parametrize(
    ("line", "read", "summary", "expected"),
    [
        ("land", landing.read_landing, "count(line), max(message_id)", (200, 199)),
        (
            "score-rolling --start earliest --models @/models",
            scoring.read_rolling_predictions,
            "sum(predicted_load_kw), max(model_id)",
            (200 * 50.0, 1),
        ),
        (
            "score --as-of 2024-03-09T23:00 --models @/models",
            read_predictions,
            "sum(predicted_load_kw), min(shard_offset)",
            (200 * 50.0, 0),
        ),
        (
            "score-and-alert --start earliest --models @/models",
            alerts.read_alert_states,
            "last_value_kw, active, alerts_raised",
            (50.0, True, 1),
        ),
        (
            "keep-readings",
            live_tables.read_live_readings,
            "message_id, power_kw",
            (199, 50.0),
        ),
        (
            "label-readings --loads @/loads",
            labelling.read_labelled_readings,
            "status, power_kw, load_kw",
            ("labelled", 50.0, 48.0),
        ),
        (
            "keep-windows",
            live_tables.read_window_load,
            "count(*), avg(peak_load_kw)",
            (3, 50.0),
        ),
        (
            "track-sessions",
            activity.read_sessions,
            "meter_id, messages, late",
            (1, 200, 0),
        ),
        (
            "count-meters",
            activity.read_reporting_counts,
            "messages, approx_meters",
            (200, 1),
        ),
        (
            "watch-outliers --readings @/archive",
            outliers.read_outliers,
            "count(*), max(column_name)",
            (200, "power_kw"),
        ),
        (
            "watch-drift --readings @/archive --models @/models --max-psi 99",
            retraining.read_drift_decisions,
            "live_values, action",
            (200, "no_drift"),
        ),
    ],
)
def test_jobs_with_topic_source(
    spark, run, small_inputs, tmp_path, line, read, summary, expected
):
    assert (
        run(
            f"{line} --source @/topic --output @/output --checkpoint @/checkpoint --drain"
        )
        == 0
    )
    assert_rows(
        read(spark, f"{tmp_path}/output").selectExpr(summary.split(", ")), [expected]
    )


@pytest.mark.parametrize(
    ("line", "table", "summary", "expected"),
    [
        (
            "keep-profiles --readings @/archive --checkpoint @/1 --drain --output @/output",
            "profile=hour",
            "bucket, row_count, avg_load_kw",
            (23, 60, 2.95),
        ),
        (
            "refit-monthly --readings @/archive --penalty 0 --checkpoint @/1 --drain "
            "--output @/output",
            "",
            "max(coefficient), max(train_rows)",
            (10 / 9, 60),
        ),
        (
            "clean-and-explore --readings @/archive --cleaned @/output --output @/results",
            "",
            "avg(power_kw), stddev(power_kw)",
            (0.0, 1.0),
        ),
        (
            "train-on-archive --readings @/archive --penalty 0 --models @/output",
            "",
            "model_id, coefficients[2]",
            (1, 1.0),
        ),
        (
            "backfill --readings @/archive --models @/models --kind plain --output @/output",
            "",
            "count(*), avg(predicted_load_kw)",
            (60, 2.95),
        ),
        (
            "import-csv --exports @/exports --output @/output",
            "records",
            "load_kw",
            (1.0,),
        ),
        (
            "merge --readings @/archive --output @/output",
            "readings",
            "sum(power_kw)",
            (120.0,),
        ),
        (
            "decode --messages @/topic --output @/output",
            "",
            "sum(power_kw)",
            (200 * 50.0,),
        ),
    ],
)
def test_jobs_with_table_source(
    spark, run, small_inputs, tmp_path, line, table, summary, expected
):
    assert run(line) == 0
    output_df = spark.read.parquet(f"{tmp_path}/output/{table}")
    assert_rows(output_df.selectExpr(summary.split(", ")), [expected])


def test_describe_covers_numeric_and_string_columns(spark, run, tmp_path, capsys):
    columns = (
        "float(id / 4) f",
        "cast(id / 8 AS decimal(9, 3)) d",
        "tinyint(id) t",
        "'abc' s",
    )
    spark.range(3).selectExpr(*columns, "true AS skipped").write.parquet(
        f"{tmp_path}/table"
    )
    assert run("describe --table @/table") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    for row in (
        "f|3|0.25|0.25|0.0|0.5|",
        "d|3|0.125|0.125|0.0|0.25|",
        "t|3|1.0|1.0|",
        "|abc|abc|",
    ):
        assert row in stdout
    assert "skipped" not in stdout


def test_query_runs_by_name(spark, run, awkward_dir, tmp_path, capsys):
    assert (
        run(f"query --name reading_gaps --data-dir {awkward_dir} --output @/gaps") == 0
    )
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/gaps"), "reading_gaps", awkward_dir
    )
    assert run("query --name nothing --data-dir @") == 1
    assert "reading_gaps" in capsys.readouterr().err
