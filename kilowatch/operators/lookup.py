"""Join per-key aggregates back to their source rows, choosing a broadcast or salted join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from kilowatch.functions.expressions import sql_name
from kilowatch.storage.scratch import checkpointed

BROADCAST_BYTES = 64 << 20

# Lookup table column holding the number of source rows for each key.
KEY_ROWS = "key_rows"

_MAX_HOT_KEYS = 10_000
_ROWS_PER_TASK = 1_000_000


def _row_bytes(data_type: DataType) -> int:
    """Return an upper bound on a value's size in bytes. Supports only fixed-width types."""
    if isinstance(data_type, StructType):
        return 16 + sum(_row_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, NumericType | BooleanType | DateType | TimestampNTZType):
        return 8
    raise TypeError(
        f"a lookup table cannot hold {data_type.simpleString()}: it has no fixed size"
    )


def _table_bytes(table: DataFrame, row_bytes: Column | None) -> int:
    if row_bytes is None:
        return _row_bytes(table.schema) * table.count()
    return table.agg(F.sum(row_bytes)).first()[0] or 0


class Lookup:
    """A lookup table with one row per key and a `key_rows` column, checkpointed and then sized.

    The table is broadcast if it fits in `broadcast_bytes`. Otherwise both sides are shuffled, and
    the 10,000 hottest keys are salted into buckets of about `rows_per_task` rows; no other key can
    account for more than 1/10,000 of the rows. A table with variable-width rows requires
    `row_bytes`, an expression for the size of a row.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
        rows_per_task: int = _ROWS_PER_TASK,
        row_bytes: Column | None = None,
    ) -> None:
        self.table = checkpointed(table)
        self.keys = list(keys)
        self.is_small = _table_bytes(self.table, row_bytes) <= broadcast_bytes
        self._broadcast_bytes = broadcast_bytes
        self._rows_per_task = rows_per_task
        self._row_bytes = row_bytes

    def for_other_rows(self, rows: DataFrame) -> "Lookup":
        """Adapt the lookup to a DataFrame other than its source, whose hot keys may differ."""
        if self.is_small:
            return self
        counts = rows.groupBy(*self.keys).agg(F.count("*").alias(KEY_ROWS))
        table = counts.join(self.table.drop(KEY_ROWS), self.keys, "left")
        return Lookup(
            table,
            self.keys,
            self._broadcast_bytes,
            self._rows_per_task,
            self._row_bytes,
        )

    def join_to(self, rows: DataFrame) -> DataFrame:
        """Left join the lookup columns onto `rows`. Unmatched rows get nulls."""
        lookup_df = self.table.drop(KEY_ROWS)
        if self.is_small:
            return rows.join(F.broadcast(lookup_df), self.keys, "left")
        # Hashing the source partition ID spreads duplicate rows and is stable across task retries.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *map(sql_name, rows.columns)), "_parts"
        )
        all_salts = F.expr("explode(sequence(0L, _parts - 1))")
        salted_df = self._with_parts(rows).withColumn("_part", salt).drop("_parts")
        replicas = (
            self._with_parts(lookup_df).withColumn("_part", all_salts).drop("_parts")
        )
        return salted_df.join(
            replicas.hint("merge"), [*self.keys, "_part"], "left"
        ).drop("_part")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        """Add `_parts`, the salt bucket count for each row's key. Hot null keys are salted too."""
        key = F.struct(*self.keys)
        num_buckets = F.ceil(F.col(KEY_ROWS) / self._rows_per_task)
        hot_keys_df = (
            self.table.filter(F.col(KEY_ROWS) > self._rows_per_task)
            .orderBy(F.desc(KEY_ROWS), *self.keys)
            .limit(_MAX_HOT_KEYS)
            .select(key.alias("_key"), num_buckets.alias("_parts"))
        )
        joined_df = df.withColumn("_key", key).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.drop("_key").fillna({"_parts": 1})
