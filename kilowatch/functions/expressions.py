"""Helpers for building Spark SQL expressions.

Expressions applied to many columns are built as SQL strings, which takes one JVM call per column
instead of one per operator.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """Quote a column name for SQL so that spaces, dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Return an exact SQL double literal, including for infinities and null."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates an expensive `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it. Spark
    does not inline across a generator, so the columns are produced by a single-row generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))
