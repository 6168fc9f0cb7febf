"""Build training data by joining the message stream with load reports that arrive later.

A stream-stream join would require a watermark and could not retract results. Instead, each stream
writes its own struct column to a shared table, which keeps the latest message and report per key.
Either side can therefore arrive first, be arbitrarily late, or be corrected.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.fields import FEATURES, LABEL
from kilowatch.functions.numbers import finite_or_else_sql
from kilowatch.sources.archive import READING_KEY
from kilowatch.sources.messages import ARRIVAL_ORDER, decode, missing_key_reason
from kilowatch.storage.layers import LayeredTable
from kilowatch.storage.scratch import cached
from kilowatch.streaming.runner import start_foreach_batch, write_batch_once

# Each struct starts with its ordering fields, so `max` returns the latest value.
_SCHEMA = f"""
    meter_id bigint, read_at timestamp_ntz,
    message struct<received_at: timestamp_ntz, message_id: bigint,
                   {", ".join(f"{name}: double" for name in FEATURES)}>,
    report struct<reported_at: timestamp_ntz, observation_id: bigint, {LABEL}: double>"""


def _latest_message_and_report(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*READING_KEY).agg(
        *(F.max(n).alias(n) for n in ("message", "report"))
    )


def _readings_table(output: str) -> LayeredTable:
    return LayeredTable(
        f"{output}/readings", _SCHEMA, _latest_message_and_report, "read_at"
    )


def start_labelling(
    messages: DataFrame,
    loads: DataFrame,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest message and report per meter and timestamp in `readings` under `output`.

    Malformed messages, and messages or reports missing a meter ID or timestamp, go to `quarantine`.
    Both streams run in a single query, so they share the checkpoint.
    """
    message_rows = decode(messages).select(
        *READING_KEY,
        F.struct(*ARRIVAL_ORDER, *FEATURES).alias("message"),
        missing_key_reason().alias("reason"),
        F.when(missing_key_reason().isNotNull(), F.col("payload")).alias("payload"),
    )
    reject_reason = F.when(F.isnull("meter_id"), "no_meter").when(
        F.isnull("read_at"), "no_time"
    )
    report_rows = loads.select(
        *READING_KEY,
        F.struct("reported_at", "observation_id", LABEL).alias("report"),
        reject_reason.alias("reason"),
    )
    table = _readings_table(output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            invalid_rows = batch.filter("reason IS NOT NULL")
            write_batch_once(invalid_rows, f"{output}/quarantine", batch_id, "parquet")
            table.add(batch.filter("reason IS NULL"), batch_id)

    combined = message_rows.unionByName(report_rows, allowMissingColumns=True)
    return start_foreach_batch(combined, process_batch, checkpoint, interval)


def read_labelled_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_labelling`. Train on rows whose `status` is `labelled`.

    The other statuses are `no_message` (no message yet) and `no_load` (missing or non-finite load).
    """
    load_sql = finite_or_else_sql(f"report.{LABEL}")
    status_sql = f"""CASE WHEN message IS NULL THEN 'no_message'
                      WHEN {load_sql} IS NULL THEN 'no_load' ELSE 'labelled' END"""
    readings = _readings_table(output).read(spark)
    return readings.selectExpr(
        *READING_KEY,
        "message.message_id",
        "report.observation_id",
        f"{status_sql} AS status",
        *(f"message.{name}" for name in FEATURES),
        f"{load_sql} AS {LABEL}",
    )
