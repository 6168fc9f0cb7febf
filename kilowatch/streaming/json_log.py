"""An append-only JSON Lines streaming sink with exactly-once semantics.

The output is partitioned by `outcome`, so accepted and quarantined messages are committed together.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kilowatch.functions.times import JSON_OPTIONS
from kilowatch.sources.messages import QUARANTINED
from kilowatch.streaming.runner import start

_ID_SCHEMA = "message_id bigint, meter_id bigint, received_at timestamp_ntz"


def start_json_log(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    interval: timedelta | None,
    lines_per_file: int | None = None,
    subfolders: Sequence[str] = (),
    *,
    preformatted: bool = False,
) -> StreamingQuery:
    """Append messages returned by `with_outcome`. Unique file names prevent overwrites.

    If `preformatted` is set, the only non-partition column must hold the complete serialized line.
    """
    file_format = "text" if preformatted else "json"

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.format(file_format).partitionBy("outcome", *subfolders)
        return writer.options(
            path=output, maxRecordsPerFile=lines_per_file or 0, **JSON_OPTIONS
        )

    return start(messages, configure_sink, checkpoint, interval)


def read_outcome(
    spark: SparkSession,
    output: str,
    outcome: str,
    fields_ddl: str,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read the ID columns and `fields_ddl` columns of committed records with the given outcome."""
    reader = spark.readStream if streaming else spark.read
    records = (
        reader.schema(f"{_ID_SCHEMA}, {fields_ddl}, outcome string")
        .options(**JSON_OPTIONS)
        .json(output)
    )
    return records.filter(F.col("outcome") == outcome).drop("outcome", "batch_id")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined messages with their rejection `reason` and original `payload`."""
    return read_outcome(spark, output, QUARANTINED, "reason string, payload binary")
