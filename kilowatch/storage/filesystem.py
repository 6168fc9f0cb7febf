"""File system helpers that work on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths in a directory, or an empty list if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        status.getPath().toString() for status in filesystem.listStatus(jvm_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.createNewFile(jvm_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")
