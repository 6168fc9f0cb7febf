"""Intermediate data, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kilowatch.errors import SettingsError
from kilowatch.session import session_settings
from kilowatch.storage.filesystem import hadoop_path

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_temporary_tables: ContextVar[ExitStack | None] = ContextVar(
    "temporary_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kilowatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory for reuse without recomputation."""
    if stack := _temporary_tables.get():
        return stack.enter_context(scratch_table(df, "temporary"))
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the data this thread wrote with `checkpointed` inside the block.

    Spark keeps checkpoints indefinitely by default, so a long-running job would fill the directory.
    """
    with ExitStack() as stack:
        stack.callback(_temporary_tables.reset, _temporary_tables.set(stack))
        yield


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files immediately instead of waiting for GC."""
    with session_settings(df.sparkSession, _DROP_SHUFFLE_FILES):
        # The setting is read when a DataFrame is created, so a new projection is needed.
        return checkpointed(df.select("*"))


def collected(df: DataFrame) -> pa.Table:
    """Collect a small DataFrame as an Arrow table and delete its shuffle files immediately."""
    with session_settings(df.sparkSession, _DROP_SHUFFLE_FILES):
        return df.select("*").toArrow()


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary Parquet table that is deleted on exit."""
    spark = df.sparkSession
    temp_dir = new_folder(spark, purpose)
    try:
        df.write.parquet(temp_dir)
        yield spark.read.schema(df.schema).parquet(temp_dir)
    finally:
        filesystem, jvm_path = hadoop_path(spark, temp_dir)
        filesystem.delete(jvm_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
