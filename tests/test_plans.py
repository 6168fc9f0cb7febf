"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from kilowatch.operators.latest import keep_last, get_latest_per_key
from kilowatch.operators.summaries import describe
from kilowatch.plans.csv_intake import parse_records_by_header
from kilowatch.queries import folder
from kilowatch.queries.catalog import all_queries
from kilowatch.session import session_settings
from kilowatch.sources.archive import without_repeats
from kilowatch.sources.csv_files import parse_standard_exports
from kilowatch.sources.messages import decode_well_formed
from kilowatch.storage.scratch import checkpointed

QUERIES = all_queries()

# The JVM never JIT-compiles methods above this size in bytes, so they run about 10x slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's plan as if inputs were too large to broadcast."""

    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield capture_plan


def max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize(
    "reduce",
    [
        without_repeats,
        lambda df: keep_last(df, ["meter_id"], ["read_at"]),
    ],
)
def test_partial_window_group_limit_precedes_every_shuffle(
    spark, awkward_dir, plan, reduce
):
    plan_text = plan(reduce(folder.readings(spark, awkward_dir)))
    limited_exchanges = re.findall(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text
    )
    assert len(limited_exchanges) == plan_text.count("Exchange") > 0


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("load_by_hour", {"read_at", "power_kw"}),
        ("reading_gaps", {"meter_id", "read_at"}),
        ("split_train_test", {"reading_id", "meter_id"}),
        (
            "monthly_peak_demand",
            {"reading_id", "meter_id", "read_at", "loaded_at", "power_kw"},
        ),
        ("lost_offset_ranges", {"shard_id", "shard_offset", "received_at"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, plan, name, columns):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan(QUERIES[name](spark, awkward_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


@pytest.mark.parametrize("name", ["alert_episodes", "alert_poll_replay"])
def test_running_aggregates_parse_input_files_once(
    spark, awkward_dir, plan, name, monkeypatch
):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(plan(df))
        return checkpointed(df)

    monkeypatch.setattr(
        "kilowatch.operators.sequences.checkpointed", capture_plan_and_checkpoint
    )
    plans.append(plan(QUERIES[name](spark, awkward_dir)))
    assert "".join(plans).count("Generate posexplode") == 1


def test_filters_on_decoded_columns_do_not_reparse_json(spark, awkward_dir, plan):
    decoded = decode_well_formed(folder.messages(spark, awkward_dir))
    plan_text = plan(
        decoded.filter("read_at IS NOT NULL AND power_kw > 0").drop("timestamp_text")
    )
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1


@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_sweep",
        "evaluate_saved_models",
        "impute_means",
        "load_shape_clusters",
        "model_error_slices",
        "nonlinear_load_model",
        "train_serve_skew",
        "transformer_fault_risk",
    ],
)
def test_wide_expressions_stay_within_jit_method_limit(spark, awkward_dir, plan, name):
    generated_code = plan(QUERIES[name](spark, awkward_dir), "codegen")
    assert max_method_size(generated_code) <= HUGE_METHOD_LIMIT


def test_csv_parsing_stays_within_jit_method_limit(spark, awkward_dir, plan):
    exports = folder.load_exports(spark, awkward_dir)
    for records in (
        parse_standard_exports(exports).records,
        parse_records_by_header(exports),
    ):
        assert max_method_size(plan(records, "codegen")) <= HUGE_METHOD_LIMIT


def test_describe_uses_whole_stage_codegen_for_wide_tables(spark, plan):
    wide_df = spark.range(9).selectExpr(*(f"id * {i} AS c{i}" for i in range(40)))
    plan_text = plan(describe(wide_df, wide_df.columns))
    assert re.search(r"\*\(1\) HashAggregate.*partial_count", plan_text)
