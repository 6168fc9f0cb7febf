"""Schemas and helpers for batch and streaming Parquet sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kilowatch.fields import FLAGS, NUMERIC_COLUMNS

READINGS_SCHEMA = (
    "reading_id bigint, meter_id bigint, read_at timestamp_ntz, loaded_at timestamp_ntz, "
    + ", ".join(
        f"{name} {'int' if name in FLAGS else 'double'}" for name in NUMERIC_COLUMNS
    )
)
ENVELOPE_SCHEMA = (
    "message_id bigint, meter_id bigint, shard_id bigint, shard_offset bigint, "
    "received_at timestamp_ntz"
)
MESSAGES_SCHEMA = f"{ENVELOPE_SCHEMA}, payload binary"
OBSERVED_LOADS_SCHEMA = (
    "observation_id bigint, meter_id bigint, read_at timestamp_ntz, reported_at timestamp_ntz, "
    "load_kw double"
)
EXPORTS_SCHEMA = "export_id bigint, meter_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
PREDICTION_FILES_SCHEMA = (
    "file_id bigint, meter_id bigint, file_name string, entry_type string, "
    "modified_at timestamp_ntz, content string"
)


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether the partition count is at most half the default parallelism."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism to use all cores."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits before costly per-row work. Large scans are unchanged."""
    return repartition_across_cores(df) if has_low_parallelism(df) else df


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads all new files, oldest first, and skips deleted files."""
    # By default Spark ignores new files over a week older than the latest, such as restored files.
    reader = spark.readStream.schema(schema).options(
        ignoreMissingFiles=True, maxFileAge="365000d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory using `file_stream_reader`."""
    return file_stream_reader(spark, schema, files_per_batch).parquet(path)
