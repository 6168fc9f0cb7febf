"""Three-step cleaning of numeric columns: mean imputation, three-sigma capping, z-score scaling.

Each step is fitted on the output of the previous one, yet any number of columns takes only two
passes: the mean and standard deviation after imputation can be derived from the non-missing values.
Applying the fitted parameters is a projection, so it also works on streaming DataFrames.
"""

import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from kilowatch.errors import InputError, ModelError
from kilowatch.functions.expressions import sql_double, sql_name
from kilowatch.functions.numbers import nullify_non_finite, finite_or_else_sql
from kilowatch.operators.lookup import BROADCAST_BYTES, KEY_ROWS, Lookup
from kilowatch.operators.reshape import posexplode_columns
from kilowatch.operators.summaries import describe

CAP_SIGMAS = 3.0

# Types cleaned by default. Wider integers are assumed to be IDs and left unchanged.
CLEANABLE_TYPES = ("int", "double")


@dataclass(frozen=True)
class CleaningParams:
    """Cleaning parameters for one column. The defaults only replace missing values with zero."""

    fill: float = 0.0
    low: float = -sys.float_info.max
    high: float = sys.float_info.max
    center: float = 0.0
    spread: float = 1.0

    def filled_sql(self, name: str) -> str:
        """Return SQL that imputes the column's missing values."""
        return finite_or_else_sql(sql_name(name), sql_double(self.fill))

    def capped_sql(self, name: str) -> str:
        """Return SQL that clips the imputed column to the limits."""
        return _clip_sql(
            self.filled_sql(name), sql_double(self.low), sql_double(self.high)
        )

    def is_outside_sql(self, name: str) -> str:
        """Return a SQL predicate matching imputed values strictly outside the limits."""
        low = sql_double(self.low)
        high = sql_double(self.high)
        return f"{self.filled_sql(name)} NOT BETWEEN {low} AND {high}"

    def cleaned_sql(self, name: str) -> str:
        """Return SQL that imputes, caps and scales the column."""
        mean = sql_double(self.center)
        stddev = sql_double(self.spread)
        return f"(({self.capped_sql(name)} - {mean}) / {stddev})"


@dataclass(frozen=True)
class ColumnFit:
    """Fitted parameters and counts for one column. `figures` is None if all values are missing."""

    figures: CleaningParams | None
    varies: bool
    present_values: int
    missing_values: int
    capped_values: int = 0


def _clip_sql(value: str, low: str, high: str) -> str:
    return f"least(greatest({value}, {low}), {high})"


def cleanable_columns(df: DataFrame) -> list[str]:
    """Return the names of the int and double columns, in schema order."""
    columns = [name for name, data_type in df.dtypes if data_type in CLEANABLE_TYPES]
    if not columns:
        raise InputError(f"no column is int or double: {df.schema.simpleString()}")
    return columns


def _limits(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Extend the `describe` output with each column's `fill`, `low`, `high` and `varies`."""
    int_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]
    present = F.col("present_values")
    missing = F.col("missing_values")
    mean = F.col("mean")
    fill = F.when(F.col("column_name").isin(int_cols), mean.cast("bigint")).otherwise(
        mean
    )

    # Derive post-imputation statistics by pooling the present values with `missing` fill values.
    row_count, delta = present + missing, fill - mean
    imputed_mean = mean + delta * missing / row_count
    sum_squares = (present - 1) * F.col(
        "stddev"
    ) ** 2 + delta**2 * present * missing / row_count
    margin = CAP_SIGMAS * F.sqrt(F.try_divide(sum_squares, row_count - 1))

    varies = F.col("minimum") < F.col("maximum")
    params = {
        k: F.when(varies, v).otherwise(F.col("minimum"))
        for k, v in {
            "fill": fill,
            "low": imputed_mean - margin,
            "high": imputed_mean + margin,
        }.items()
    }
    return describe(df, columns, keys).withColumns(params | {"varies": varies})


def fit_limits(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnFit]:
    """Fit fill values and cap limits in one pass. Fill values are truncated for integer columns."""
    stats = {row.column_name: row for row in _limits(df, columns).collect()}

    def to_column_fit(row: Row) -> ColumnFit:
        params = (
            None if row.fill is None else CleaningParams(row.fill, row.low, row.high)
        )
        return ColumnFit(
            params, bool(row.varies), row.present_values, row.missing_values
        )

    return {name: to_column_fit(stats[name]) for name in columns}


def fit_cleaning(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnFit]:
    """Fit all three steps. A constant column is centered on its value, with a `spread` of 1."""
    fits = fit_limits(df, columns)
    non_constant_params = {
        name: fit.figures for name, fit in fits.items() if fit.varies
    }
    scaling_stats = (
        _compute_scaling_stats(df, non_constant_params) if non_constant_params else {}
    )

    def add_scaling_params(name: str, fit: ColumnFit) -> ColumnFit:
        if fit.figures is None:
            return fit
        if not fit.varies:
            return replace(fit, figures=replace(fit.figures, center=fit.figures.fill))
        stats = scaling_stats[name]
        params = replace(fit.figures, center=stats.center, spread=stats.spread or 1.0)
        return replace(fit, figures=params, capped_values=stats.capped_values)

    return {name: add_scaling_params(name, fit) for name, fit in fits.items()}


def _compute_scaling_stats(
    df: DataFrame, params: Mapping[str, CleaningParams]
) -> dict[str, Row]:
    """Compute each column's `center`, `spread` and `capped_values` after imputation and capping."""
    columns = list(params)
    fill, low, high = (
        f"array({', '.join(sql_double(getattr(p, attr)) for p in params.values())})[position]"
        for attr in ("fill", "low", "high")
    )
    stats_df = (
        posexplode_columns(df, columns)
        .withColumn("filled", F.expr(f"coalesce(value, {fill})"))
        .withColumn("capped", F.expr(_clip_sql("filled", low, high)))
        .groupBy("position")
        .agg(
            F.avg("capped").alias("center"),
            F.stddev_samp("capped").alias("spread"),
            F.expr("count_if(capped != filled) AS capped_values"),
        )
    )
    return {columns[row.position]: row for row in stats_df.collect()}


def get_cleaning_params(fits: Mapping[str, ColumnFit]) -> dict[str, CleaningParams]:
    """Return the parameters for each fitted column. An all-missing column is cleaned to zero."""
    return {
        name: fit.figures or CleaningParams(low=0.0, high=0.0)
        for name, fit in fits.items()
    }


def validate_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `ModelError` if any required column is missing or not numeric."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if missing_cols := [name for name in columns if name not in numeric_cols]:
        raise ModelError(
            f"the input has no numeric column for: {', '.join(missing_cols)}"
        )


def apply_cleaning_params(
    df: DataFrame, params: Mapping[str, CleaningParams]
) -> DataFrame:
    """Replace the columns in `params` with their cleaned values and pass the others through."""
    validate_columns(df, params)
    return df.withColumns(
        {name: F.expr(p.cleaned_sql(name)) for name, p in params.items()}
    )


def clean(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    constant_as_null: bool = False,
) -> DataFrame:
    """Fit and apply the cleaning steps to `columns`, which defaults to `cleanable_columns`.

    An all-missing column becomes null. A constant column has zero standard deviation and cannot
    be scaled, so it becomes 0.0, or null if `constant_as_null` is set.
    """
    fits = fit_cleaning(df, cleanable_columns(df) if columns is None else columns)
    params = {
        name: fit.figures
        for name, fit in fits.items()
        if fit.varies or (fit.figures and not constant_as_null)
    }
    null_exprs = {name: F.expr(sql_double(None)) for name in fits if name not in params}
    return apply_cleaning_params(df, params).withColumns(null_exprs)


def impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run only the first step: impute missing values with the column mean, preserving types."""
    dtypes = dict(df.dtypes)
    nullified_df = nullify_non_finite(df, columns)
    means = nullified_df.selectExpr(
        *(f"avg({sql_name(name)})" for name in columns)
    ).first()
    imputed_exprs = {
        name: F.expr(
            f"coalesce({sql_name(name)}, CAST({sql_double(mean)} AS {dtypes[name]}))"
        )
        for name, mean in zip(columns, means)
    }
    return nullified_df.withColumns(imputed_exprs)


def cap(df: DataFrame, fits: Mapping[str, ColumnFit]) -> DataFrame:
    """Run only the first two steps: impute and cap, keeping the original units."""
    capped_exprs = {
        name: F.expr(fit.figures.capped_sql(name) if fit.figures else sql_double(None))
        for name, fit in fits.items()
    }
    return df.withColumns(capped_exprs)


def _compute_limits_per_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return one row per key, with a `_limits` struct that has one field per column."""
    entry = F.struct("column_name", F.struct("fill", "low", "high", "varies"))
    per_key_df = (
        _limits(df, columns, [key])
        .groupBy(key)
        .agg(
            F.expr(f"max(present_values + missing_values) AS {KEY_ROWS}"),
            F.map_from_entries(F.collect_list(entry)).alias("by_name"),
        )
    )
    limits = F.struct(*(F.col("by_name")[name].alias(name) for name in columns))
    return per_key_df.select(key, KEY_ROWS, limits.alias("_limits"))


def clean_per_key(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Fit and apply the cleaning steps separately for each key. Rows with a null key are dropped.

    Within a key, a column with one distinct non-missing value becomes 0.0; one with none, null.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    quoted_cols = [sql_name(name) for name in columns]

    def build_lookup(per_key_df: DataFrame) -> Lookup:
        return Lookup(per_key_df, [key], broadcast_bytes)

    def capped_sql(col: str) -> str:
        fill, low, high = (
            f"_limits.{col}.{field}" for field in ("fill", "low", "high")
        )
        return _clip_sql(finite_or_else_sql(col, fill), low, high)

    def scaling_stats_sql(col: str) -> str:
        return f"struct(avg({col}) AS center, stddev_samp({col}) AS spread) AS {col}"

    def clean_col(col: str) -> Column:
        z_score = f"try_divide({capped_sql(col)} - _scales.{col}.center, _scales.{col}.spread)"
        return F.expr(
            f"CASE _limits.{col}.varies WHEN true THEN {z_score} WHEN false THEN 0D END"
        )

    limits = build_lookup(_compute_limits_per_key(valid_df, columns, key))
    scaling_stats_df = (
        limits.join_to(valid_df)
        .selectExpr(key, *(f"{capped_sql(col)} AS {col}" for col in quoted_cols))
        .groupBy(key)
        .agg(
            F.expr(
                f"struct({', '.join(map(scaling_stats_sql, quoted_cols))}) AS _scales"
            )
        )
    )
    params = build_lookup(limits.table.join(scaling_stats_df, key))
    result = params.join_to(valid_df).withColumns(
        dict(zip(columns, map(clean_col, quoted_cols)))
    )
    return result.selectExpr(*map(sql_name, df.columns))
