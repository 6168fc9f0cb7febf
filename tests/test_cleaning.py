import math

import numpy as np
import pytest

from kilowatch.errors import InputError, ModelError
from kilowatch.fields import NUMERIC_COLUMNS
from kilowatch.operators import cleaning
from kilowatch.plans import preparation
from kilowatch.queries import folder
from kilowatch.session import create_small_df
from kilowatch.streaming.runner import finish
from tests.support.compare import assert_matches_statement, assert_rows, to_tuples


def reference_cleaning(values, truncate=False):
    column = np.array(values, dtype=float)
    mean = column[np.isfinite(column)].mean()
    column[~np.isfinite(column)] = math.trunc(mean) if truncate else mean
    three_sigma = 3 * column.std(ddof=1)
    column = column.clip(column.mean() - three_sigma, column.mean() + three_sigma)
    return ((column - column.mean()) / column.std(ddof=1)).tolist()


def test_two_pass_cleaning_matches_sequential_impute_cap_and_scale(spark):
    doubles = [1.0, 2.0, None, math.nan, -math.inf, 500.0, *[3.0] * 20]
    integers = [-3, -2, None, None, -400, 5, *[-2] * 20]
    ids = range(len(doubles))
    df = create_small_df(
        spark, zip(ids, doubles, integers), "id bigint, `Load (k.W)` double, `a``b` int"
    )
    expected = zip(
        ids, reference_cleaning(doubles), reference_cleaning(integers, truncate=True)
    )
    assert_rows(cleaning.clean(df), expected)


def test_only_int_and_double_columns_are_cleaned(spark):
    df = spark.range(1).selectExpr("id", "float(1) f", "1.5 d", "1 i", "'x' s", "1D x")
    assert cleaning.cleanable_columns(df) == ["i", "x"]
    with pytest.raises(InputError, match="no column is int or double"):
        cleaning.clean(df.drop("i", "x"))


@pytest.mark.parametrize(
    "rows", [[(0.1, None)], [(0.1, None), (None, math.nan), (0.1, None)]]
)
def test_constant_and_empty_columns(spark, rows):
    df = create_small_df(spark, rows, "constant double, empty double")
    assert_rows(cleaning.clean(df), [(0.0, None)] * len(rows))
    assert_rows(cleaning.clean(df, constant_as_null=True), [(None, None)] * len(rows))


def test_imputation_truncates_for_integers_and_is_idempotent(spark):
    df = create_small_df(
        spark, [(-1, 1.0), (-4, 2.0), (None, math.inf)], "whole int, real double"
    )
    imputed_df = cleaning.impute(df, df.columns)
    assert imputed_df.dtypes == df.dtypes
    assert_rows(imputed_df, [(-1, 1.0), (-4, 2.0), (-2, 1.5)])
    assert_rows(cleaning.impute(imputed_df, df.columns), to_tuples(imputed_df))


def test_cleaning_params_for_missing_column_are_rejected(spark):
    with pytest.raises(ModelError, match="voltage_v"):
        cleaning.apply_cleaning_params(
            spark.range(1), {"voltage_v": cleaning.CleaningParams()}
        )


def test_cleaning_per_meter_without_broadcast(spark, awkward_dir):
    readings = folder.readings(spark, awkward_dir)
    cleaned_df = cleaning.clean_per_key(
        readings, NUMERIC_COLUMNS, "meter_id", broadcast_bytes=0
    )
    assert_matches_statement(cleaned_df, "clean_by_meter", awkward_dir)


def test_stream_cleaning_with_saved_params_matches_batch(spark, awkward_dir, tmp_path):
    readings = folder.readings(spark, awkward_dir)
    preparation.save_cleaning_params(
        readings, ["power_kw", "overload"], f"{tmp_path}/figures"
    )
    params = preparation.load_cleaning_params(spark, f"{tmp_path}/figures")
    stream_df = cleaning.apply_cleaning_params(
        folder.stream(spark, awkward_dir, "meter_readings"), params
    )
    columns = ["reading_id", *params]
    writer = stream_df.select(columns).writeStream.trigger(availableNow=True)
    finish(
        writer.start(
            f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/progress"
        )
    )
    expected = cleaning.clean(readings.select(columns))
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), to_tuples(expected))


def test_capping_writes_all_rows_in_original_units(spark, awkward_dir, tmp_path):
    readings = folder.readings(spark, awkward_dir)
    changes_df = preparation.cap_readings(readings, f"{tmp_path}/capped")
    upper_bound = (
        changes_df.filter("column_name = 'power_kw' AND side = 'high'")
        .first()
        .capped_value
    )
    capped_df = spark.read.parquet(f"{tmp_path}/capped")
    assert tuple(capped_df.selectExpr("count(power_kw)", "max(power_kw)").first()) == (
        readings.count(),
        upper_bound,
    )


def test_kept_and_skipped_vectors_are_written_separately(spark, awkward_dir, tmp_path):
    preparation.store_feature_vectors(
        folder.readings(spark, awkward_dir), f"{tmp_path}/vectors"
    )

    def read_outcomes(partition):
        return {
            row.outcome
            for row in spark.read.parquet(f"{tmp_path}/vectors/{partition}").collect()
        }

    assert read_outcomes("rows=kept") == {"kept"}
    assert read_outcomes("rows=skipped") == {"no_label", "bad_feature"}
