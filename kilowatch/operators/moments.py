"""Compute means and co-moments of many columns in a single pass.

These are sufficient statistics for least squares and correlation, and they can be merged exactly
across sets of rows. Cross-validation, backtests, per-meter models and streaming refreshes
therefore scan their input once, regardless of how many models they fit.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIALS_SCHEMA = "group bigint, packed array<double>"
_MERGE_PARTITIONS = 32
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class Moments:
    """Weighted means, scatter matrix (centered cross-product sums) and min/max of a set of rows."""

    rows: int
    weight: float
    mean: np.ndarray
    scatter: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one row per observation."""
        total_weight = weights.sum()
        mean = weights @ values / total_weight
        centered = values - mean
        scatter = (centered.T * weights) @ centered
        return cls(
            len(values),
            total_weight,
            mean,
            scatter,
            values.min(axis=0),
            values.max(axis=0),
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        total_weight = self.weight + other.weight
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (
            self.weight * other.weight / total_weight
        )
        return Moments(
            self.rows + other.rows,
            total_weight,
            self.mean + delta * (other.weight / total_weight),
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the columns with at least two distinct values."""
        return (self.least < self.greatest) & (self.scatter.diagonal() > 0)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.scatter.diagonal() / self.weight)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN for pairs that include a constant column."""
        norm = np.where(self.varies, np.sqrt(self.scatter.diagonal()), np.nan)
        return self.scatter / np.outer(norm, norm)

    def scaled(self, center: np.ndarray, scale: np.ndarray) -> "Moments":
        """Return the moments after subtracting `center` and dividing by a positive `scale`."""
        mean, minima, maxima = (
            np.array([self.mean, self.least, self.greatest]) - center
        ) / scale
        scatter = self.scatter / np.outer(scale, scale)
        return Moments(self.rows, self.weight, mean, scatter, minima, maxima)

    def pack(self) -> list[float]:
        """Serialize the moments to a flat list for an `array<double>` column."""
        meta = [len(self.mean), self.rows, self.weight]
        return np.concatenate(
            [meta, self.mean, self.least, self.greatest, *self.scatter]
        ).tolist()

    @classmethod
    def unpack(cls, packed: Sequence[float]) -> "Moments":
        """Deserialize the output of `pack`."""
        num_cols, num_rows, total_weight = packed[:3]
        stats = np.array(packed[3:]).reshape(-1, int(num_cols))
        return cls(int(num_rows), total_weight, stats[0], stats[3:], stats[1], stats[2])


def total(partials: Iterable[Moments]) -> Moments:
    """Merge partial moments into a single result."""
    return reduce(add, partials)


def _select_inputs(
    df: DataFrame, columns: Sequence[Column | str], group: Column, weight: Column | None
) -> DataFrame:
    input_df = df.select(
        group.cast("bigint"), F.lit(1.0) if weight is None else weight, *columns
    )
    return input_df.toDF(
        "group", "weight", *(f"x{index}" for index in range(len(columns)))
    )


def _batch_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Moments]]:
    """Yield per-group moments for each `_select_inputs` batch, sorted by group within the batch."""
    for batch in batches:
        groups, weights, *columns = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        values = np.array(columns, dtype=float).T
        order = np.argsort(groups, kind="stable")
        for idx in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            yield int(groups[idx[0]]), Moments.of(
                values[idx], weights[idx].astype(float)
            )


def _unpack_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for group, packed in zip(batch["group"].to_pylist(), batch["packed"]):
            yield group, Moments.unpack(packed.values.to_numpy())


def _merge_consecutive(
    partials: Iterable[tuple[int, Moments]],
) -> Iterator[tuple[int, Moments]]:
    """Merge consecutive partials of the same group, holding one group in memory at a time."""
    for group, group_partials in groupby(partials, itemgetter(0)):
        yield group, total(moments for _, moments in group_partials)


def _merge_all(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    merged = {}
    for group, moments in partials:
        merged[group] = merged[group] + moments if group in merged else moments
    return merged


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields a small number of plain Python rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(batches))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _pack_moments(
    partials: Iterable[tuple[int, Moments]],
) -> Iterator[tuple[int, list[float]]]:
    return ((group, moments.pack()) for group, moments in partials)


def collect_grouped_moments(
    df: DataFrame,
    columns: Sequence[Column | str],
    group: Column,
    weight: Column | None = None,
) -> dict[int, Moments]:
    """Collect moments of non-null columns by a low-cardinality integer key, such as fold or month.

    Each task emits one partial aggregate per group, and a fixed number of tasks merge them.
    Partials are merged in input partition order, so reruns produce identical results.
    """

    def compute_partials(batches):
        return _pack_moments(_merge_all(_batch_moments(batches)).items())

    def merge_partials(batches):
        return _pack_moments(_merge_consecutive(_unpack_moments(batches)))

    partials = (
        _map_rows(
            _select_inputs(df, columns, group, weight),
            compute_partials,
            _PARTIALS_SCHEMA,
        )
        .withColumn("source", F.spark_partition_id())
        .repartition(F.expr(f"source % {_MERGE_PARTITIONS}"))
        .sortWithinPartitions("group", "source")
    )
    merged = _map_rows(partials, merge_partials, _PARTIALS_SCHEMA).collect()
    return dict(
        sorted(_merge_all((g, Moments.unpack(packed)) for g, packed in merged).items())
    )


def collect_moments(
    df: DataFrame, columns: Sequence[Column | str], weight: Column | None = None
) -> Moments | None:
    """Collect moments of non-null columns over all rows. Return None if the input is empty."""
    return collect_grouped_moments(df, columns, F.lit(0), weight).get(0)


def map_moments(
    df: DataFrame,
    columns: Sequence[Column | str],
    key: str,
    finalize: Callable[[int, Moments], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Map each key's moments to rows with `finalize`, for any number of non-null integer keys.

    Rows are range-partitioned by key and source partition. This keeps a small key's rows together
    and spreads a hot key over many tasks, whose partial aggregates are then merged.
    """

    def compute_partials(batches):
        return _pack_moments(_merge_consecutive(_batch_moments(batches)))

    def merge_and_finalize(batches):
        for group, moments in _merge_consecutive(_unpack_moments(batches)):
            yield from finalize(group, moments)

    partitioned_df = (
        _select_inputs(df, columns, F.col(key), None)
        .withColumn("source", F.spark_partition_id())
        .repartitionByRange("group", "source")
        .sortWithinPartitions("group")
        .drop("source")
    )
    partials = _map_rows(
        partitioned_df, compute_partials, _PARTIALS_SCHEMA
    ).repartition("group")
    return _map_rows(partials.sortWithinPartitions("group"), merge_and_finalize, schema)
