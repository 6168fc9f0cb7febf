"""Streaming query lifecycle helpers and idempotent sinks."""

import math
import signal
import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kilowatch.functions.times import JSON_OPTIONS, to_micros
from kilowatch.session import THROUGHPUT_SETTINGS, session_settings, create_small_df
from kilowatch.storage.filesystem import is_complete
from kilowatch.storage.scratch import temporary_checkpoints
from kilowatch.storage.tables import read_table


def state_partition_settings(
    spark: SparkSession, max_partitions: float = math.inf
) -> dict[str, str]:
    """Return the shuffle partition setting for a streaming query.

    State cannot be repartitioned later, so if the session sets no partition count, use the
    default parallelism (the number of cores) instead of Spark's fixed default.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = int(
        spark.conf.get(key, str(spark.sparkContext.defaultParallelism))
    )
    return {key: str(min(num_partitions, max_partitions))}


def start(
    stream: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint: str,
    interval: timedelta | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query with query-specific SQL `settings`."""
    spark = stream.sparkSession
    writer = configure_sink(stream.writeStream).option("checkpointLocation", checkpoint)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{to_micros(interval)} microseconds")
    query_settings = {
        **THROUGHPUT_SETTINGS,
        **state_partition_settings(spark),
        **(settings or {}),
    }
    with session_settings(spark, query_settings):
        return writer.start()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: timedelta | None,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with each batch and its id. The last batch is replayed after a failure.

    DataFrame checkpoints created by `batch_handler` are cleaned up when it returns.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints():
            batch_handler(batch, batch_id)

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(mode).foreachBatch(process_batch)

    return start(stream, configure_sink, checkpoint, interval, settings)


def finish(query: StreamingQuery) -> None:
    """Wait for a query to terminate, raising its exception if it fails."""
    query.awaitTermination()


def _last_batch_progress(query: StreamingQuery) -> tuple[int, int] | None:
    """Return the id and input row count of the last reported batch. The count is 0 while idle."""
    progress = query.lastProgress
    return progress and (progress.batchId, progress.numInputRows)


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the in-progress batch to commit, then stop the query."""
    initial_progress = _last_batch_progress(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _last_batch_progress(query) == initial_progress
    ):
        time.sleep(0.05)
    query.stop()


def run_until_stopped(*queries: StreamingQuery) -> None:
    """Wait until all queries end, one fails, or SIGINT or SIGTERM is received; then stop them all."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_requested.set()) for signum in signals
    ]
    try:
        while any(q.isActive for q in queries) and not any(
            q.exception() for q in queries
        ):
            if stop_requested.wait(0.5):
                break
    finally:
        for query in queries:
            stop_gracefully(query)
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)
    for query in queries:
        finish(query)


def write_batch_once(
    df: DataFrame, output: str, batch_id: int, file_format: str
) -> None:
    """Write a batch to its own `batch_id` partition, skipping it if already fully written."""
    batch_path = f"{output}/batch_id={batch_id}"
    if not is_complete(df.sparkSession, batch_path):
        partition_columns = ["outcome"] if "outcome" in df.columns else []
        writer = df.write.options(partitionOverwriteMode="static", **JSON_OPTIONS)
        writer.save(batch_path, file_format, "overwrite", partition_columns)


@dataclass(frozen=True)
class BatchStateTable:
    """A table that persists DataFrame state between micro-batches.

    Batches alternate between two directories, so a replayed batch can still read the previous
    batch's state. Every batch must call `save`.
    """

    checkpoint: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first."""
        if batch_id == 0:
            return create_small_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def save(self, state: DataFrame, batch_id: int) -> DataFrame:
        """Write the state after a batch and read it back from storage."""
        state.write.mode("overwrite").parquet(self._folder(batch_id))
        return read_table(state.sparkSession, self._folder(batch_id), self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.checkpoint}/carried/{batch_id % 2}"
