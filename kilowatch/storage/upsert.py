"""Upserts into a plain partitioned Parquet table.

Only the affected partitions are read and rewritten. Their new contents are fully written to a
hidden staging directory before being copied over the old ones, so a failure during the overwrite
loses no data: the next upsert completes the copy first. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.storage.filesystem import (
    exists,
    hadoop_path,
    is_complete,
    list_folder,
    touch,
)
from kilowatch.storage.scratch import checkpointed
from kilowatch.storage.tables import read_table, replace_partitions

_STAGING = "_staging"
_PUBLISHED = "_PUBLISHED"


def upsert(
    changes: DataFrame,
    path: str,
    partition: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `changes` into the table and return the new contents of the affected partitions.

    `resolve` takes the union of existing and new rows and returns those to keep, with the same
    columns. The upsert is idempotent as long as duplicate rows do not affect that result.
    """
    spark = changes.sparkSession
    schema = changes.schema
    if not exists(spark, path):
        replace_partitions(resolve(changes), path, partition)
        return read_table(spark, path, schema)

    _recover_staged_writes(spark, path, partition)
    changes = checkpointed(changes)
    # Safe to collect: one value per partition directory, no more than Spark lists on any read.
    affected_partitions = [
        row[0] for row in changes.select(partition).distinct().collect()
    ]
    partition_filter = F.col(partition).isin(affected_partitions)
    if affected_partitions:
        existing = read_table(spark, path, schema).filter(partition_filter)
        _stage_and_publish(resolve(existing.unionByName(changes)), path, partition)
    return read_table(spark, path, schema).filter(partition_filter)


def _stage_and_publish(rows: DataFrame, path: str, partition: str) -> None:
    spark = rows.sparkSession
    staging_dir = f"{path}/{_STAGING}/{uuid.uuid4().hex}"
    rows.write.parquet(staging_dir)
    replace_partitions(read_table(spark, staging_dir, rows.schema), path, partition)
    # Delete the _SUCCESS marker first so a partially deleted directory is never republished.
    for cleanup_path in (f"{staging_dir}/_SUCCESS", staging_dir):
        filesystem, jvm_path = hadoop_path(spark, cleanup_path)
        filesystem.delete(jvm_path, True)


def _recover_staged_writes(spark: SparkSession, path: str, partition: str) -> None:
    """Publish writes fully staged by earlier runs. Their directories are marked, not deleted."""
    for staging_dir in list_folder(spark, f"{path}/{_STAGING}"):
        if is_complete(spark, staging_dir) and not exists(
            spark, f"{staging_dir}/{_PUBLISHED}"
        ):
            replace_partitions(spark.read.parquet(staging_dir), path, partition)
            touch(spark, f"{staging_dir}/{_PUBLISHED}")
