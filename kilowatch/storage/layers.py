"""Append-only, merge-on-read tables for streams, with write cost proportional to batch size.

Each batch writes its changes to its own immutable directory, called a *layer*. Readers merge only
committed layers, so they never see a partial write. Every eight layers of the same size are
compacted into one, which keeps both the layer count and the write amplification logarithmic.
Each table is tied to a single stream's checkpoint.
"""

import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kilowatch.operators.latest import keep_last
from kilowatch.session import create_small_df
from kilowatch.storage.filesystem import hadoop_path, is_complete, list_folder

_FAN_IN = 8
# Retain superseded layers this long after compaction, for readers that have already listed them.
_GRACE_SECONDS = 600
_LAYER_NAME = re.compile(r"/batches=(\d+)-(\d+)$")
# Maximum number of sort column values to push down to the scan for row group skipping.
_MAX_PUSHDOWN_VALUES = 1000


class LayeredTable:
    """A merge-on-read table whose contents are `resolve` applied to all appended changes.

    `resolve` must preserve the columns and give the same result on partially resolved input.
    Files are sorted by the `sort_by` column to speed up lookups in `matching`.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        sort_by: str,
    ) -> None:
        self._path = path
        self._schema = schema
        self._resolve = resolve
        self._sort_by = sort_by
        self._written: set[range] = set()
        self._superseded_at: dict[range, float] = {}

    def add(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is empty or already committed, and return its stored rows."""
        spark = changes.sparkSession
        layer = range(batch_id, batch_id + 1)
        self._compact(spark, batch_id)
        if not is_complete(spark, self._folder(layer)):
            self._write(self._prepare(changes, batch_id), layer)
            if self._rows(spark, [layer]).isEmpty():
                self._remove_own(spark, layer)
                return self._rows(spark, [])
        return self._rows(spark, [layer])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Filters on the grouping keys of `resolve` are pushed down to the scan."""
        layers = self._layers(spark)
        rows = self._rows(spark, layers)
        return self._resolve(rows) if len(layers) > 1 else rows

    def last_written(self, spark: SparkSession) -> Row | None:
        """Return an arbitrary row from the latest layer, or None if there is none."""
        return self._rows(spark, self._layers(spark)[-1:]).first()

    def matching(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the resolved rows that match `keys`, from layers preceding batch `before`.

        `keys` must include the `sort_by` column.
        """
        spark = keys.sparkSession
        layers = [layer for layer in self._layers(spark) if layer.stop <= before]
        rows = self._rows(spark, layers)
        if not layers:
            return rows
        pushdown_values = (
            keys.select(self._sort_by).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        )
        if len(pushdown_values) <= _MAX_PUSHDOWN_VALUES:
            rows = rows.filter(
                F.col(self._sort_by).isin([value for value, in pushdown_values])
            )
        return self._resolve(rows.join(keys.distinct(), keys.columns, "left_semi"))

    def touched(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the resolved rows that match `keys`, up to and including batch `batch_id`.

        `keys` must cover every row added by that batch.
        """
        if self._layers(keys.sparkSession) == [range(batch_id, batch_id + 1)]:
            return self.read(keys.sparkSession)
        return self.matching(keys, batch_id + 1)

    def _prepare(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return self._resolve(changes)

    def _folder(self, layer: range) -> str:
        return f"{self._path}/batches={layer[0]}-{layer[-1]}"

    def _layers(self, spark: SparkSession) -> list[range]:
        """Return the batch ranges of committed layers that are not superseded, oldest first."""
        matches = filter(None, map(_LAYER_NAME.search, list_folder(spark, self._path)))
        all_layers = [range(int(match[1]), int(match[2]) + 1) for match in matches]
        live: list[range] = []
        for layer in sorted(
            all_layers, key=lambda batches: (batches.start, -batches.stop)
        ):
            is_superseded = live and layer.start < live[-1].stop
            if not is_superseded and is_complete(spark, self._folder(layer)):
                live.append(layer)
        return live

    def _rows(self, spark: SparkSession, layers: Sequence[range]) -> DataFrame:
        if not layers:
            return create_small_df(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*map(self._folder, layers))

    def _write(self, rows: DataFrame, layer: range) -> None:
        rows.sortWithinPartitions(self._sort_by).write.parquet(
            self._folder(layer), "overwrite"
        )
        self._written.add(layer)

    def _remove_own(self, spark: SparkSession, layer: range) -> None:
        self._written.remove(layer)
        filesystem, jvm_path = hadoop_path(spark, self._folder(layer))
        filesystem.delete(jvm_path, True)

    def _remove_superseded(self, spark: SparkSession, live: Sequence[range]) -> None:
        """Delete superseded layers after the grace period. Layers from earlier runs are kept."""
        now = time.monotonic()
        for layer in self._written.difference(live):
            if now - self._superseded_at.setdefault(layer, now) >= _GRACE_SECONDS:
                self._remove_own(spark, layer)
                del self._superseded_at[layer]

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        """Compact the layers of batches before `batch_id`, which will never be replayed."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * _FAN_IN) == 0:
            num_batches *= _FAN_IN
        if num_batches == 1:
            return
        live = self._layers(spark)
        target_layer = range(batch_id - num_batches, batch_id)
        self._remove_superseded(spark, live)
        source_layers = [layer for layer in live if layer.start in target_layer]
        if len(source_layers) > 1:
            self._write(self._resolve(self._rows(spark, source_layers)), target_layer)


class KeyedTable(LayeredTable):
    """An upsert table that keeps the latest row per key. Keys must be unique within a batch."""

    def __init__(self, path: str, schema: str, keys: Sequence[str]) -> None:
        def deduplicate(rows: DataFrame) -> DataFrame:
            return keep_last(rows, keys, ["batch_id"])

        super().__init__(path, f"{schema}, batch_id bigint", deduplicate, keys[0])

    def _prepare(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return changes.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
