"""Tables maintained incrementally by streaming queries.

Spark's streaming deduplication keeps the first row it processes and evicts keys older than the
watermark. These tables must deduplicate by an explicit ordering however late a row arrives, so
each batch is added to a layered table. The result is unaffected by batch order or replays.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kilowatch.fields import FEATURES, MAX_DELAY, REFRESH_INTERVAL
from kilowatch.functions.times import to_micros, time_bucket_index, time_bucket_start
from kilowatch.operators.latest import keep_first, keep_last
from kilowatch.plans.dashboard import VIEW_ROWS, latest_entries
from kilowatch.sources.archive import READING_KEY
from kilowatch.sources.messages import ARRIVAL_ORDER, decode, missing_key_reason
from kilowatch.sources.prediction_files import data_files, timed_records
from kilowatch.storage.layers import KeyedTable, LayeredTable
from kilowatch.storage.scratch import cached
from kilowatch.streaming.runner import start_foreach_batch, write_batch_once

WINDOW = timedelta(minutes=15)
SLIDE = timedelta(minutes=5)

_ID_SCHEMA = "meter_id bigint, read_at timestamp_ntz, message_id bigint, received_at timestamp_ntz"
_VIEW_COLUMNS = (
    "meter_id bigint, timestamp_text string, read_at timestamp_ntz, "
    "predicted_load_kw double, file_id bigint, newest_rank int"
)


@contextmanager
def _decode_and_quarantine(
    batch: DataFrame,
    features: Sequence[str],
    reason: Column,
    quarantine: str,
    batch_id: int,
) -> Iterator[DataFrame]:
    """Decode a batch, quarantine rows with a non-null `reason` with their payload, and yield the rest."""
    flagged = decode(batch, features).withColumn("reason", reason)
    rejected_payload = F.expr("IF(reason IS NULL, NULL, payload) AS payload")
    columns = *READING_KEY, *ARRIVAL_ORDER, *features
    with cached(flagged.select(*columns, "reason", rejected_payload)) as df:
        quarantine_df = df.select(*ARRIVAL_ORDER, "meter_id", "reason", "payload")
        write_batch_once(
            quarantine_df.filter("reason IS NOT NULL"), quarantine, batch_id, "parquet"
        )
        yield df.filter("reason IS NULL").select(*columns)


def _live_readings_table(output: str) -> LayeredTable:
    schema = ", ".join([_ID_SCHEMA, *(f"{name} double" for name in FEATURES)])
    deduplicate = partial(keep_last, keys=READING_KEY, order=ARRIVAL_ORDER)
    return LayeredTable(f"{output}/readings", schema, deduplicate, "read_at")


def start_live_readings(
    messages: DataFrame, output: str, checkpoint: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert into `readings` under `output`, keeping the latest message per meter and timestamp.

    Messages without a meter id or a valid timestamp are written to `quarantine`.
    """
    readings = _live_readings_table(output)
    quarantine = f"{output}/quarantine"

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with _decode_and_quarantine(
            batch, FEATURES, missing_key_reason(), quarantine, batch_id
        ) as valid_df:
            readings.add(valid_df, batch_id)

    return start_foreach_batch(messages, upsert_batch, checkpoint, interval)


def read_live_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `start_live_readings`."""
    return _live_readings_table(output).read(spark)


def aggregate_sliding_load(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and peak of each meter's power readings over sliding windows."""
    length, slide = (
        f"{to_micros(duration)} microseconds" for duration in (WINDOW, SLIDE)
    )
    return (
        readings.withColumn("window_start", F.window("read_at", length, slide).start)
        .groupBy("meter_id", "window_start")
        .agg(
            F.count("*").alias("readings"),
            F.avg("power_kw").alias("avg_load_kw"),
            F.max("power_kw").alias("peak_load_kw"),
        )
    )


def _windows_table(output: str) -> KeyedTable:
    schema = (
        "meter_id bigint, window_start timestamp_ntz, readings bigint, "
        "avg_load_kw double, peak_load_kw double"
    )
    return KeyedTable(f"{output}/windows", schema, ["window_start", "meter_id"])


def _expand_slide_range(
    readings: DataFrame, preceding: int, following: int
) -> DataFrame:
    slides = readings.select("meter_id", "slide").distinct()
    return slides.withColumn(
        "slide", F.expr(f"explode(sequence(slide - {preceding}, slide + {following}))")
    )


def start_window_load(
    messages: DataFrame, output: str, checkpoint: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain `aggregate_sliding_load` results in `windows` under `output`, including open windows.

    Messages are deduplicated to the first per meter and timestamp and stored in `first_readings`.
    Those that are invalid, too late or too far in the future are quarantined in `set_aside`. Each
    batch recomputes only the windows that contain its readings.
    """
    delay = F.col("received_at") - F.col("read_at")
    reason = F.coalesce(
        missing_key_reason(),
        F.when(F.isnull("power_kw"), "no_power")
        .when(delay > F.lit(MAX_DELAY), "too_late")
        .when(delay < F.lit(-MAX_DELAY), "too_far_ahead"),
    )
    deduplicate = partial(keep_first, keys=READING_KEY, order=ARRIVAL_ORDER)
    schema = f"{_ID_SCHEMA}, power_kw double, slide bigint"
    readings = LayeredTable(f"{output}/first_readings", schema, deduplicate, "slide")
    windows = _windows_table(output)
    overlap_slides = WINDOW // SLIDE - 1

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with _decode_and_quarantine(
            batch, ["power_kw"], reason, f"{output}/set_aside", batch_id
        ) as valid_df:
            slide = time_bucket_index(F.col("read_at"), SLIDE)
            added = readings.add(valid_df.withColumn("slide", slide), batch_id)
        window_readings = readings.touched(
            _expand_slide_range(added, overlap_slides, overlap_slides), batch_id
        )
        window_start = time_bucket_start(F.col("slide"), SLIDE).alias("window_start")
        affected_keys = _expand_slide_range(added, overlap_slides, 0).select(
            "meter_id", window_start
        )
        windows.add(
            aggregate_sliding_load(window_readings).join(
                affected_keys, affected_keys.columns, "left_semi"
            ),
            batch_id,
        )

    return start_foreach_batch(messages, upsert_batch, checkpoint, interval)


def read_window_load(spark: SparkSession, output: str) -> DataFrame:
    """Read the window aggregates maintained by `start_window_load`."""
    return _windows_table(output).read(spark).drop("batch_id")


def _dashboard_view_table(view: str, row_limit: int) -> LayeredTable:
    schema = f"{_VIEW_COLUMNS}, modified_at timestamp_ntz, path string, line_no int, row_limit int"
    return LayeredTable(
        view, schema, partial(latest_entries, row_limit=row_limit), "meter_id"
    )


def start_dashboard_view(
    listing: DataFrame,
    view: str,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
    row_limit: int = VIEW_ROWS,
) -> StreamingQuery:
    """Maintain each meter's latest `row_limit` predictions in `view` as prediction files arrive.

    Each batch writes only its own latest records. Superseded entries are excluded from reads
    immediately and deleted from storage when layers are compacted.
    """
    records = timed_records(data_files(listing)).withColumn(
        "row_limit", F.lit(row_limit)
    )
    return start_foreach_batch(
        records, _dashboard_view_table(view, row_limit).add, checkpoint, interval
    )


def read_dashboard_view(spark: SparkSession, view: str) -> DataFrame:
    """Read the view maintained by `start_dashboard_view`, using the row limit of its latest run."""
    last_written = _dashboard_view_table(view, VIEW_ROWS).last_written(spark)
    table = _dashboard_view_table(
        view, last_written.row_limit if last_written else VIEW_ROWS
    )
    return table.read(spark).select(StructType.fromDDL(_VIEW_COLUMNS).names)
