"""The tables of a data folder, each a Parquet file or folder named `<table>.parquet`."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kilowatch.errors import NoModelError, TooFewRowsError
from kilowatch.models.registry import Registry, read_registry
from kilowatch.session import create_small_df
from kilowatch.sources import tables
from kilowatch.storage.scratch import new_folder

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_SCHEMAS = {
    "meter_readings": tables.READINGS_SCHEMA,
    "meter_messages": tables.MESSAGES_SCHEMA,
    "observed_loads": tables.OBSERVED_LOADS_SCHEMA,
    "csv_exports": tables.EXPORTS_SCHEMA,
    "prediction_files": tables.PREDICTION_FILES_SCHEMA,
}


def path(data_dir: str, table: str) -> str:
    """Where a table lies."""
    return f"{data_dir}/{table}.parquet"


def table_path_glob(data_dir: str, table: str) -> str:
    """The table's `path` as a pattern, since a stream cannot be read from a single file's name."""
    return path(data_dir, f"{{{table}}}")


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table under its known schema, split as it is stored."""
    return spark.read.schema(_SCHEMAS[table]).parquet(path(data_dir, table))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of typed readings."""
    return scan_table(spark, data_dir, "meter_readings")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log."""
    return tables.repartition_if_small(scan_table(spark, data_dir, "meter_messages"))


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded CSV files."""
    return tables.repartition_if_small(scan_table(spark, data_dir, "csv_exports"))


def prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of the prediction folders."""
    return tables.repartition_if_small(scan_table(spark, data_dir, "prediction_files"))


def load_model_registry(spark: SparkSession, data_dir: str) -> Registry:
    """The saved model versions."""
    return read_registry(spark, path(data_dir, "load_models"))


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table as a stream. All that is there forms one batch, so its row order does not matter."""
    rows = tables.stream_parquet(
        spark, table_path_glob(data_dir, table), _SCHEMAS[table]
    )
    holds_text = table in ("meter_messages", "prediction_files")
    if holds_text and tables.has_low_parallelism(scan_table(spark, data_dir, table)):
        return tables.repartition_across_cores(rows)
    return rows


def new_stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh output folder and checkpoint folder."""
    root = new_folder(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"


def empty_without_model(schema: str) -> Callable[[Query], Query]:
    """Give a query these columns, and no rows but a warning if it can find or fit no model."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).selectExpr(
                    *StructType.fromDDL(schema).names
                )
            except (NoModelError, TooFewRowsError) as reason:
                log.warning("%s gives no rows: %s", query.__name__, reason)
                return create_small_df(spark, [], schema)

        return run

    return decorate
