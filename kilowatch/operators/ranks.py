"""Exact ranks and percentiles without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.lookup import BROADCAST_BYTES, KEY_ROWS, Lookup
from kilowatch.operators.reshape import posexplode_columns
from kilowatch.operators.sequences import SegmentedWindow, with_balanced_segments


def _value_counts(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Return one row per key and distinct value, with its row count in `equal`."""
    counts = df.groupBy(*keys, col).agg(F.count("*").alias("equal"))
    return with_balanced_segments(counts, keys, [col])


def _with_rows_below(counts: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return SegmentedWindow(keys, [col]).sum_before(counts, F.col("equal"), "below")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, with one column per entry in `percents`.

    Keys and values must be non-null.
    """
    counts = _value_counts(df, keys, col)
    totals = counts.groupBy(*keys).agg(
        F.count("*").alias(KEY_ROWS), F.sum("equal").alias("total")
    )
    percentile_exprs = (
        F.expr(
            f"min({col}) FILTER (WHERE 100 * (below + equal) >= {percent} * total) AS {name}"
        )
        for name, percent in percents.items()
    )
    cumulative_df = Lookup(totals, keys).join_to(_with_rows_below(counts, keys, col))
    return cumulative_df.groupBy(*keys).agg(*percentile_exprs)


def average_ranks(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace the given non-null columns with their ranks. Ties get their average rank.

    Rows with the same `id_col` must be duplicates. They are collapsed into one row, with their
    count in `copies`.
    """
    long_df = posexplode_columns(df, columns, id_col)
    counts = _with_rows_below(
        _value_counts(long_df, ["position"], "value"), ["position"], "value"
    )
    ranks = counts.selectExpr(
        "position", "value", f"equal AS {KEY_ROWS}", "below + (equal + 1) / 2 AS rank"
    )
    rank_exprs = (
        F.expr(f"max(rank) FILTER (WHERE position = {position}) AS {name}")
        for position, name in enumerate(columns)
    )
    ranked_df = Lookup(ranks, ["position", "value"], broadcast_bytes).join_to(long_df)
    return ranked_df.groupBy(id_col).agg(
        F.expr("count_if(position = 0) AS copies"), *rank_exprs
    )
