"""Unpivot DataFrames from wide to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_name
from kilowatch.functions.numbers import nullify_non_finite


def unpivot_values(
    df: DataFrame, exprs: Mapping[str, Column], name: str, value: str
) -> DataFrame:
    """Repeat each row once per entry, with the entry's key in `name` and its value in `value`."""
    entries = (F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in exprs.items())
    return df.select("*", F.inline(F.array(*entries)))


def posexplode_columns(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the given columns into (`position`, `value`) rows. Non-finite values become null."""
    values_sql = ", ".join(f"double({sql_name(name)})" for name in columns)
    long_df = df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (position, value)"
    )
    return nullify_non_finite(long_df, ["value"])


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[Column],
    keys: Sequence[str] = (),
    beside: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to each column, returning one row per key and `column_name`.

    The expressions refer to the column as `value` and may also use the columns in `beside`. In wide
    format, this many aggregates would exceed Spark's codegen field limit and run three times
    slower. Without keys, every column gets a row, with null aggregates if the input is empty.
    """
    long_df = posexplode_columns(df, columns, *keys, *beside)
    agg_df = long_df.groupBy(*keys, "position").agg(F.struct(*agg_exprs).alias("found"))
    if not keys:
        by_position = F.map_from_entries(F.collect_list(F.struct("position", "found")))
        agg_df = (
            agg_df.agg(by_position.alias("by_position"))
            .selectExpr("*", f"explode(sequence(0, {len(columns) - 1})) AS position")
            .selectExpr("position", "by_position[position] AS found")
        )
    column_name = F.get(F.lit(list(columns)), "position").alias("column_name")
    return agg_df.select(*keys, column_name, "found.*")
