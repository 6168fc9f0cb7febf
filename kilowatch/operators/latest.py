"""Deduplicate and select the latest rows, per key or overall. Nulls always sort as oldest."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Iterable[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    Spark applies the rank filter in each task before the shuffle (`WindowGroupLimit`), so a
    hot key's rows are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row. Each task shuffles at most one row per key."""
    return _top_n_per_key(df, keys, map(F.desc, order), 1, "_rank").drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row. Each task shuffles at most one row per key."""
    return _top_n_per_key(df, keys, map(F.asc, order), 1, "_rank").drop("_rank")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the latest `n` rows per key, with `newest_rank` starting at 1 for the latest.

    Rows are first ranked within salt buckets, so the final ranking of a key receives at most
    `n` rows per bucket, regardless of how many input partitions contain that key.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(_SALT_BUCKETS)))
    candidates = _top_n_per_key(
        salted_df, [*keys, "_salt"], map(F.desc, order), n, "newest_rank"
    )
    return _top_n_per_key(
        candidates.drop("_salt"), keys, map(F.desc, order), n, "newest_rank"
    )


def get_latest_overall(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the latest `n` rows, with `row_no` (1 = oldest) and `newest_rank` (1 = latest)."""
    latest_df = df.orderBy(*(F.desc(name) for name in order)).limit(n)
    sortable_row = F.struct(F.struct(*order).alias("place"), F.struct("*").alias("row"))
    return (
        latest_df.agg(F.sort_array(F.collect_list(sortable_row)).alias("rows"))
        .selectExpr("size(rows) AS total", "posexplode(rows.row) AS (position, row)")
        .selectExpr(
            "row.*", "position + 1 AS row_no", "total - position AS newest_rank"
        )
    )
