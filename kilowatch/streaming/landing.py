"""The landing job: persist every message from the topic to JSON Lines files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.functions.times import JSON_OPTIONS
from kilowatch.sources.landed import format_landed_line, unwrap_landed_lines
from kilowatch.sources.messages import QUARANTINED, with_well_formed_flag, with_outcome
from kilowatch.streaming.json_log import read_quarantine, start_json_log

LANDED = "landed"


def start_landing(
    messages: DataFrame,
    landing: str,
    checkpoint: str,
    interval: timedelta | None = None,
    lines_per_file: int | None = None,
) -> StreamingQuery:
    """Write well-formed messages to the landing directory, serialized with `format_landed_line`.

    Malformed messages are quarantined with their raw payload. Each file holds at most
    `lines_per_file` messages, and any remainder is written to a smaller file.
    """
    routed = with_outcome(
        with_well_formed_flag(messages), LANDED, [format_landed_line().alias("line")]
    )
    quarantine_json = F.to_json(
        F.struct(*routed.drop("line", "outcome").columns), JSON_OPTIONS
    )
    lines = routed.select(F.coalesce("line", quarantine_json).alias("line"), "outcome")
    return start_json_log(
        lines, landing, checkpoint, interval, lines_per_file, preformatted=True
    )


def read_landed_messages(
    spark: SparkSession, landing: str, *, streaming: bool = False
) -> DataFrame:
    """Read messages from the committed landing files, restoring the original topic schema."""
    reader = spark.readStream if streaming else spark.read
    lines = unwrap_landed_lines(reader.text(landing).selectExpr("value AS line"))
    return lines.filter("envelope IS NOT NULL").select("envelope.*", "payload")


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Read all processed messages with their `outcome` and, if landed, their payload as `line`."""
    id_cols = "message_id", "meter_id"
    landed = read_landed_messages(spark, landing).selectExpr(
        *id_cols, f"'{LANDED}' AS outcome", "string(payload) AS line"
    )
    quarantined = read_quarantine(spark, landing).selectExpr(
        *id_cols, f"'{QUARANTINED}'", "NULL"
    )
    return landed.union(quarantined)
