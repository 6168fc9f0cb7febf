"""Aggregates that stay exact, and never raise, on constant and empty columns.

Merging partial variances leaves a floating-point error near 1e-30 for a constant column, so
constant columns are always detected by comparing their minimum and maximum.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_name


def sample_stddev(name: str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for all-equal values."""
    x = sql_name(name)
    return F.expr(f"IF(count({x}) > 1 AND min({x}) = max({x}), 0D, stddev_samp({x}))")


def pooled_statistics(
    row_count: Column, mean: Column, variance: Column, window: WindowSpec | None = None
) -> tuple[Column, Column, Column]:
    """Combine per-group statistics into an overall count, mean and sample standard deviation.

    Each input row gives the mean and population variance of `row_count` values. Between-group
    variance is computed from covariances to avoid catastrophic cancellation in sums of squares.
    """

    def over(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    count = over(F.sum(row_count))
    pooled_mean = over(F.sum(row_count * mean)) / count
    between_groups = over(F.covar_pop(row_count * mean, mean)) - pooled_mean * over(
        F.covar_pop(row_count, mean)
    )
    sum_squares = over(F.sum(row_count * variance)) + over(F.count("*")) * F.greatest(
        between_groups, F.lit(0.0)
    )
    return count, pooled_mean, F.sqrt(F.try_divide(sum_squares, count - 1))


def pearson(first: str, second: str, *, nulls_as_zero: bool = False) -> Column:
    """Return the Pearson correlation, or null if either column is constant or empty.

    Rows with a null in either column are skipped, unless `nulls_as_zero` replaces the null with 0.
    """
    a, b = sql_name(first), sql_name(second)
    if nulls_as_zero:
        x, y = f"coalesce({a}, 0D)", f"coalesce({b}, 0D)"
    else:
        x = f"IF({b} IS NULL, NULL, {a})"
        y = f"IF({a} IS NULL, NULL, {b})"
    return F.expr(
        f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END"""
    )


def rmse(error: str) -> Column:
    """Return the root mean squared error."""
    return F.expr(f"sqrt(avg({sql_name(error)} * {sql_name(error)}))")


def r_squared(error: str, label: str) -> Column:
    """Return 1 - SSE / SST using the group's mean label; null if the label is constant or empty."""
    e, y = sql_name(error), sql_name(label)
    return F.expr(
        f"IF(min({y}) < max({y}), 1 - try_divide(avg({e} * {e}), var_pop({y})), NULL)"
    )
