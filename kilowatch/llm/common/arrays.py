"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def flatten_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting `data` at `offsets`. Inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `limit`. An oversized item gets its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def group_bounds(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the `run_bounds` of a table sorted by numeric keys."""
    return run_bounds(*(table[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric keys so that no group is split across tables."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*pending, batch]).combine_chunks()
            last_group_start = group_bounds(table, keys)[-2]
            pending = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending:
        yield pa.Table.from_batches(pending)
