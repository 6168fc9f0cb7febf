"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from kilowatch.queries.statements import all_statements

STATEMENTS = all_statements()


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def load_readings_pdf(data_dir: str) -> pd.DataFrame:
    """Load meter readings into pandas, with missing and infinite values as NaN."""
    return pd.read_parquet(f"{data_dir}/meter_readings.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=True)
        return all(_close(a, e, tolerance) for a, e in pairs)
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(actual_df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    actual_rows = sorted(to_tuples(actual_df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            row, expected_row, tolerance
        ), f"{actual_df.columns}\n{row} !=\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_statement(
    actual_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that `actual_df` matches the named SQL statement's result, ignoring extra columns."""
    expected = run_sql(STATEMENTS[statement_name], data_dir)
    assert_rows(actual_df.select(expected.column_names), to_tuples(expected))
