"""Message topic sources, backed by Kafka or by a directory of Parquet or JSON Lines files.

All sources return the `MESSAGES_SCHEMA` columns, so every streaming job can run on any of them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.errors import SettingsError
from kilowatch.functions.times import to_utc_ntz, time_literal
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.sources.folders import (
    list_folders,
    explode_numbered_lines,
    stream_folders,
)
from kilowatch.sources.landed import unwrap_landed_lines
from kilowatch.sources.tables import MESSAGES_SCHEMA, stream_parquet
from kilowatch.storage.tables import read_or_create_table

START_POSITIONS = ("earliest", "latest")

# A Kafka message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48
_KAFKA = "kafka://"
_JSON_LINES = "jsonl:"


@dataclass(frozen=True)
class Topic:
    """The location and read options of a message source.

    `location` is `kafka://host:port[,host:port]/topic`, a Parquet directory, or `jsonl:` followed
    by a directory of landed files or files with one payload per line. `batch_size` caps the number
    of messages (Kafka) or files (directories) per micro-batch. Data that expired before it was
    read is skipped.

    `start` only applies until a checkpoint exists. For directories, `latest` skips the files
    present on the first run. A Parquet topic can instead start `as_of` a past timestamp: each
    shard then starts after the highest offset it received before that time.
    """

    location: str
    start: str = "earliest"
    batch_size: int | None = None
    as_of: datetime | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise SettingsError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )
        is_parquet = not self.location.startswith((_KAFKA, _JSON_LINES))
        if self.as_of and not (is_parquet and self.start == "latest"):
            raise SettingsError(
                "only a Parquet topic can start at the latest offsets as of a time"
            )

    def open(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the topic as a streaming DataFrame for the job that uses `checkpoint`."""
        if self.location.startswith(_KAFKA):
            options = self.kafka_options(spark.sparkContext.defaultParallelism)
            return from_kafka_records(
                spark.readStream.format("kafka").options(**options).load()
            )
        if self.location.startswith(_JSON_LINES):
            folder = self.location.removeprefix(_JSON_LINES)
            files = stream_folders(spark, folder, self.batch_size)
            new_files = self._new_files(
                files, partial(list_folders, spark, folder), "path", checkpoint
            )
            return from_json_lines(new_files)
        messages = stream_parquet(
            spark, self.location, MESSAGES_SCHEMA, self.batch_size
        )
        read_existing = partial(
            spark.read.schema(MESSAGES_SCHEMA).parquet, self.location
        )
        if self.as_of:
            return self._new_offsets(messages, read_existing, checkpoint)
        return self._new_files(
            messages, read_existing, "_metadata.file_path", checkpoint
        )

    def kafka_options(self, min_partitions: int) -> dict[str, str]:
        """Build the Kafka source options. Large partitions are split to reach `min_partitions`."""
        url = urlparse(self.location)
        topic_name = url.path.strip("/")
        if not url.netloc or not topic_name:
            raise SettingsError(
                f"expected kafka://host:port/topic, got {self.location!r}"
            )
        options = {
            "kafka.bootstrap.servers": url.netloc,
            "subscribe": topic_name,
            "startingOffsets": self.start,
            "failOnDataLoss": "false",
            "minPartitions": str(min_partitions),
        }
        if self.batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return options

    def _new_files(
        self,
        stream: DataFrame,
        read_existing: Callable[[], DataFrame],
        path_col: str,
        checkpoint: str,
    ) -> DataFrame:
        """Filter out the files present on the first run when starting from `latest`.

        The backlog is tracked by path because a file that arrives later may have any timestamp.
        """
        if self.start == "earliest":
            return stream
        file_key = F.xxhash64(path_col).alias("file_key")
        backlog = read_or_create_table(
            stream.sparkSession,
            f"{checkpoint}/backlog",
            lambda: read_existing().groupBy(file_key).agg(F.count("*").alias(KEY_ROWS)),
        )
        lookup = Lookup(backlog.withColumn("is_old", F.lit(True)), ["file_key"])
        return lookup.join_to(stream.select("*", file_key)).filter("is_old IS NULL")[
            stream.columns
        ]

    def _new_offsets(
        self,
        messages: DataFrame,
        read_existing: Callable[[], DataFrame],
        checkpoint: str,
    ) -> DataFrame:
        prior_offset = F.when(
            F.col("received_at") < time_literal(self.as_of), F.col("shard_offset")
        )
        agg_exprs = F.max(prior_offset).alias("latest_offset"), F.count("*").alias(
            KEY_ROWS
        )
        offsets = read_or_create_table(
            messages.sparkSession,
            f"{checkpoint}/start_offsets",
            lambda: read_existing().groupBy("shard_id").agg(*agg_exprs),
        )
        joined = Lookup(offsets, ["shard_id"]).join_to(messages)
        return joined.filter("coalesce(shard_offset > latest_offset, true)")[
            messages.columns
        ]


def from_json_lines(listing: DataFrame) -> DataFrame:
    """Convert each line of the listed files to a message. Landed lines keep their envelope.

    For other lines, the shard is the file, the meter comes from the file's directory, and the
    receive time is the file's modification time.
    """
    fallback_sql = "struct(file_id div 2 + line_no, meter_id, file_id, bigint(line_no), modified_at)"
    lines = unwrap_landed_lines(explode_numbered_lines(listing))
    envelope = F.coalesce(
        "envelope", F.expr(fallback_sql).cast(lines.schema["envelope"].dataType)
    )
    return lines.withColumn("envelope", envelope).select("envelope.*", "payload")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, parsing a numeric string key as the meter ID.

    A single device does not need a key, so records without one default to meter 0.
    """
    return records.select(
        F.expr(f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id"),
        F.expr("try_cast(coalesce(string(key), '0') AS bigint) AS meter_id"),
        F.expr("bigint(partition) AS shard_id"),
        F.col("offset").alias("shard_offset"),
        to_utc_ntz(F.col("timestamp")).alias("received_at"),
        F.col("value").alias("payload"),
    )
