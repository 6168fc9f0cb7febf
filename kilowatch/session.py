"""SparkSession configuration and helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

THROUGHPUT_SETTINGS = {
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid a sort when a task writes only a few partitions, such as a table and its quarantine.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build the CLI session with `settings` as overrides. The library works with any session."""
    defaults = THROUGHPUT_SETTINGS | {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Iterative jobs checkpoint at every step, so clean up unreferenced checkpoints.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a call site for every column operator makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Per-stream class loaders would recompile the same generated code for every stream.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName(name)
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured shuffle partition count, before AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
