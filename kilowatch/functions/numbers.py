"""Numeric expressions. Null, NaN and infinite values are all treated as missing."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_name


def _is_finite(expr: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({expr})) < double('inf')"


def finite_or_else_sql(expr: str, default: str = "NULL") -> str:
    """Build SQL that returns the SQL expression `expr` if it is finite, otherwise `default`."""
    return f"IF({_is_finite(expr)}, {expr}, {default})"


def finite_or_null(col_name: str) -> Column:
    """Return the column with NaN and infinities replaced by null."""
    return F.expr(finite_or_else_sql(sql_name(col_name)))


def nullify_non_finite(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace NaN and infinities with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in col_names})


def all_finite(col_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are finite."""
    return F.expr(" AND ".join(_is_finite(sql_name(name)) for name in col_names))


def count_missing(col_names: Iterable[str]) -> Column:
    """Count the missing values per row across the given columns."""
    return F.expr(
        " + ".join(f"IF({_is_finite(sql_name(name))}, 0, 1)" for name in col_names)
    )


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format to exactly `scale` decimal places, rounding half away from zero; null becomes ''."""
    # Adding zero normalises -0.0 to 0.0 so that it is formatted without a minus sign.
    return F.when(value.isNull(), "").otherwise(
        F.format_string(f"%.{scale}f", value + 0.0)
    )
