"""Window operations on per-key sequences that are too large for a single task.

A window partitioned by meter or shard would sort all of a hot key's rows in one task. Instead,
each sequence is split into consecutive *segments*. Windows are evaluated within each segment,
and the other segments contribute through one partial aggregate each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.times import time_bucket_index
from kilowatch.storage.scratch import checkpointed

SEGMENT = "segment"


def with_time_segments(df: DataFrame, ts_col: str, duration: timedelta) -> DataFrame:
    """Assign segments by time bucket. Suits fixed-interval data, where segment size is bounded."""
    # Keep it non-nullable, or a join would add a null filter to one branch and recompute the input.
    return df.withColumn(
        SEGMENT, F.coalesce(time_bucket_index(F.col(ts_col), duration), F.lit(0))
    )


def with_balanced_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into segments of roughly equal size, regardless of skew.

    Spark picks the range boundaries by sampling, so the result is checkpointed to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return checkpointed(partitioned_df.withColumn(SEGMENT, F.spark_partition_id()))


def _null_safe_add(first: str, second: str) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)


@dataclass(frozen=True)
class SegmentedWindow:
    """Running aggregates over a DataFrame with a `segment` column.

    Keys and segments must be non-null, `order` must be unique within a key, and the segment must be
    non-decreasing in `order`. Each method reads its input twice, so the input should be cheap to
    compute, end in a shuffle or be checkpointed.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum `value` over the key's preceding rows, or null if there are none."""
        return self._scan(df, F.max, F.greatest, F.asc, value, output_col)

    def min_after(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the minimum `value` over the key's following rows, or null if there are none."""
        return self._scan(df, F.min, F.least, F.desc, value, output_col)

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of `value` over the key's preceding rows, or 0 if there are none."""
        return self._scan(df, F.sum, _null_safe_add, F.asc, value, output_col)

    def _scan(
        self,
        df: DataFrame,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[str, str], Column],
        sort_direction: Callable[[str], Column],
        value: Column,
        output_col: str,
    ) -> DataFrame:
        def preceding_window(partition_cols: Sequence[str], order: Sequence[str]):
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        segment_keys = [*self.keys, SEGMENT]
        prefix_agg = aggregate("_total").over(preceding_window(self.keys, [SEGMENT]))
        prefix_df = (
            df.groupBy(*segment_keys)
            .agg(aggregate(value).alias("_total"))
            .select(*segment_keys, prefix_agg.alias("_carried"))
        )
        return (
            df.withColumn(
                output_col,
                aggregate(value).over(preceding_window(segment_keys, self.order)),
            )
            .join(prefix_df, segment_keys)
            .withColumn(output_col, combine(output_col, "_carried"))
            .drop("_carried")
        )


def with_end_time(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    max_duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Add each row's end time: the key's next timestamp, at most `max_duration` after its own.

    Keys and timestamps must be non-null, and timestamps must be unique within a key.
    """
    segmented = with_balanced_segments(df, keys, [ts_col])
    with_next_ts = SegmentedWindow(keys, [ts_col]).min_after(
        segmented, F.col(ts_col), output_col
    )
    end_time = F.least(output_col, F.col(ts_col) + F.lit(max_duration))
    return with_next_ts.select(*df.columns, end_time.alias(output_col))


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """As-of join each left row to its key's latest right row at or before its timestamp.

    The right columns are null if the match is older than `tolerance`. Keys and timestamps must be
    non-null, and right timestamps must be unique within a key. Both sides are unioned and sorted
    together, which avoids the row explosion of a range join.
    """
    value_cols = [name for name in right.columns if name not in (*keys, ts_col)]
    candidates = right.select(
        *keys, ts_col, F.struct(ts_col, *value_cols).alias("_offer")
    )
    unioned = left.unionByName(candidates, allowMissingColumns=True)
    order = [ts_col, "_is_left"]
    segmented = with_balanced_segments(
        unioned.withColumn("_is_left", F.isnull("_offer")), keys, order
    )
    is_recent = F.col("_match")[ts_col] >= F.col(ts_col) - F.lit(tolerance)
    return (
        SegmentedWindow(keys, order)
        .max_before(segmented, F.col("_offer"), "_match")
        .filter("_is_left")
        .select(
            *left.columns,
            *(F.when(is_recent, F.col("_match")[c]).alias(c) for c in value_cols)
        )
    )
