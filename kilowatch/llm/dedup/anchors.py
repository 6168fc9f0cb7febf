"""Anchor hashes (minimizers) for matching identical text windows across a corpus.

A window's anchor is the minimum hash of its fixed-length substrings. Identical windows share an
anchor. So do long runs of consecutive windows, which lets each run be shuffled as a single row.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from kilowatch.llm.common.arrays import flatten_binary, slice_by_size

ANCHORS_SCHEMA = "anchor bigint, piece bigint, first int, stop int, occurrences int"
WORD_BYTES = 8

_BATCH_BYTES = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _extend_by_doubling(
    values: np.ndarray, size: int, target_size: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `size` to `target_size` items by repeated doubling."""
    while size < target_size:
        step = min(size, target_size - size)
        values = combine(values[:-step], values[step:])
        size = size + step
    return values


def _compute_window_anchors(
    data: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether an occurrence of the previous anchor just left it."""
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1).copy()
    hashes = _mix_hashes(
        _extend_by_doubling(
            words, WORD_BYTES, width, lambda left, right: _mix_hashes(left) + right
        )
    )
    anchors = _extend_by_doubling(hashes, 1, window - width + 1, np.minimum)
    return anchors, np.append(False, hashes[: len(anchors) - 1] == anchors[:-1])


def anchor_runs(
    window: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of consecutive windows that share an anchor in each `piece`.

    `data` must be at least one window long. A run covers the windows starting in `[first, stop)`.
    Two windows in a run can be identical only if the anchor has multiple `occurrences` in it.
    """
    for batch in batches:
        piece_ids = batch["piece"].to_numpy()
        data, offsets = flatten_binary(batch["data"])
        for chunk in slice_by_size(np.diff(offsets), _BATCH_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            anchors, anchor_evicted = _compute_window_anchors(
                data[bounds[0] : bounds[-1]], window, width
            )
            bounds = bounds - bounds[0]
            last_windows = bounds[1:] - window

            is_run_start = np.append(True, anchors[1:] != anchors[:-1])
            is_run_start[bounds[:-1]] = is_run_start[last_windows[:-1] + 1] = True
            run_starts = np.flatnonzero(is_run_start)
            row = np.searchsorted(bounds, run_starts, side="right") - 1
            runs = {
                "anchor": anchors[run_starts].view(np.int64),
                "piece": piece_ids[chunk][row],
                "first": (run_starts - bounds[row]).astype(np.int32),
                "stop": (np.append(run_starts[1:], len(anchors)) - bounds[row]).astype(
                    np.int32
                ),
                "occurrences": np.add.reduceat(
                    is_run_start | anchor_evicted, run_starts, dtype=np.int32
                ),
            }
            yield pa.record_batch(runs).filter(run_starts <= last_windows[row])
