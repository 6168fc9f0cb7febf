"""Parquet and CSV sinks for batch jobs. Table-level Parquet sinks return the updated table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kilowatch.functions.expressions import sql_name
from kilowatch.session import create_small_df
from kilowatch.storage.filesystem import exists, is_complete


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with `schema`, or return an empty DataFrame if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return create_small_df(spark, [], struct_type)
    return (
        spark.read.schema(struct_type)
        .parquet(path)
        .selectExpr(*map(sql_name, struct_type.names))
    )


def read_or_create_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, computing and writing it first unless an earlier run already completed it."""
    if not is_complete(spark, path):
        compute().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits large partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), *, cluster: bool = True
) -> DataFrame:
    """Overwrite a table. Clustering is not worth the shuffle when there are few partitions."""
    output_df = _cluster_by_partition(df, partition_by) if cluster else df
    writer = output_df.write.mode("overwrite").partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = (
        _cluster_by_partition(df, [partition])
        .write.mode("overwrite")
        .partitionBy(partition)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def append_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows to a table, creating it if it does not exist."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def filter_new_rows(df: DataFrame, path: str, key: str) -> DataFrame:
    """Return the rows whose key is not already in the table at `path`."""
    existing_keys = read_table(df.sparkSession, path, df.select(key).schema).distinct()
    return df.join(existing_keys, key, "left_anti")


def replace_ordered_csv(df: DataFrame, path: str, order: str) -> None:
    """Overwrite `path` with a single sorted, headerless CSV file. Intended for small results."""
    df.coalesce(1).sortWithinPartitions(order).write.mode("overwrite").csv(path)
