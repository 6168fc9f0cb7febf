"""Readers that load directories of text files as a *listing*, with one row per file.

Files for meter 123 are stored in `root/123/` or `root/meter_id=123/`. Files in a shared output
directory (all meters or unknown senders) have a null `meter_id`, and each line identifies its own
meter. Files in any other directory, such as a single-device directory, default to meter 0.
Quarantine partitions next to a job's output are excluded. A listing has the columns of
`PREDICTION_FILES_SCHEMA` plus each file's `path`.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.csv_text import split_lines
from kilowatch.functions.times import to_utc_ntz
from kilowatch.sources.messages import QUARANTINED
from kilowatch.sources.tables import file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOLDER_OPTIONS = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
_METER_FOLDER = r"/(?:meter_id=)?(-?\d+)/[^/]+$"
_SHARED_FOLDER = r"/(?:outcome|meter_id)=[^/]+/[^/]+$"
_GLOB_METACHAR = re.compile(r"[\\*?\[\]{}]")
_RATE_LIMITED_ROOT_KEY = "cut_from"


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root`. Files are opened only if `content` is used."""
    return _as_listing(
        spark.read.format("binaryFile").options(**_FOLDER_OPTIONS).load(root)
    )


def read_selected_files(selected_files: DataFrame) -> DataFrame:
    """Return a listing for the paths in `selected_files` without opening any other files.

    Collects the paths to the driver, where Spark already holds every path of the source listing.
    """
    paths = [
        _GLOB_METACHAR.sub(r"\\\g<0>", row.path)
        for row in selected_files.select("path").collect()
    ]
    reader = selected_files.sparkSession.read.format("binaryFile").schema(
        _BINARY_FILE_SCHEMA
    )
    return _as_listing(reader.options(**_FOLDER_OPTIONS).load(paths))


def stream_folders(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same listing as `list_folders`, oldest file first, reading each file once."""
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    listing = _as_listing(reader.options(**_FOLDER_OPTIONS).load(root))
    return (
        listing
        if files_per_batch is None
        else listing.withMetadata("path", {_RATE_LIMITED_ROOT_KEY: root})
    )


def get_rate_limited_root(listing: DataFrame) -> str | None:
    """Return the root directory of a rate-limited file stream, or None for other listings.

    Rate limiting can split files with the same modification time across micro-batches.
    """
    return (
        listing.schema["path"].metadata.get(_RATE_LIMITED_ROOT_KEY)
        if "path" in listing.columns
        else None
    )


def _as_listing(files: DataFrame) -> DataFrame:
    meter_id = F.regexp_extract("path", _METER_FOLDER, 1).try_cast("bigint")
    return files.filter(~F.col("path").contains(f"/outcome={QUARANTINED}/")).select(
        F.xxhash64("path").alias("file_id"),
        F.coalesce(meter_id, F.when(~F.col("path").rlike(_SHARED_FOLDER), 0)).alias(
            "meter_id"
        ),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit("FILE").alias("entry_type"),
        to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
        F.col("content").cast("string").alias("content"),
        "path",
    )


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode `content` into one row per non-empty `line`. Empty lines count toward `line_no`."""
    return (
        files.select(
            "*", F.posexplode(split_lines(F.col("content"))).alias("line_no", "line")
        )
        .drop("content")
        .filter("line != ''")
        .withColumn("line_no", F.expr("line_no + 1"))
    )
