"""Depth-limited suffix array construction by two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successors, about half of the total) are sorted by
string comparison. The remaining L-type suffixes are placed by induced sorting from their
successors in one scan over the buckets. The text is treated as zero-padded at the end.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from kilowatch.llm.common.arrays import ragged_range, run_bounds

_ALPHABET_SIZE = 256
_ROW_BATCH_SIZE = 4096


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row `i` holds the first `depth` bytes of suffix `i`."""
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _is_s_type(text: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes whose first byte is smaller than the next differing byte."""
    run_bytes = text[runs[:-1]]
    return np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(runs))


def _induce_l_type_suffixes(
    run_ends: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Order a bucket's L-type suffixes, given the sorted suffixes that end a run of its byte.

    This vectorises a scan that would take one step per byte to place the last suffix of each run,
    then the second to last, and so on.
    """
    offsets_from_end = ragged_range(np.zeros_like(run_lengths), run_lengths)
    return (np.repeat(run_ends, run_lengths) - offsets_from_end)[
        np.argsort(offsets_from_end, kind="stable")
    ]


def _sort_by_prefix(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(prefixes.shape[1]),
        len(suffixes),
        [None, pa.py_buffer(prefixes[suffixes])],
    )
    return suffixes[pc.sort_indices(keys).to_numpy()]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of a non-empty text's suffixes, sorted by their first `depth` bytes."""
    prefixes = _prefix_view(text, depth)
    runs = run_bounds(text)
    is_s_type = _is_s_type(text, runs)
    bucket_sizes = np.bincount(text, minlength=_ALPHABET_SIZE)
    bucket_end = np.cumsum(bucket_sizes)
    order = np.empty(len(text), np.int64)

    # Stage 1: sort the S-type suffixes, which come last within each first-byte bucket.
    s_suffixes = np.flatnonzero(is_s_type)
    s_counts = np.bincount(text[s_suffixes], minlength=_ALPHABET_SIZE)
    s_start = bucket_end - s_counts
    s_buckets = np.split(
        s_suffixes[np.argsort(text[s_suffixes], kind="stable")], np.cumsum(s_counts)
    )
    for byte in np.flatnonzero(s_counts):
        order[s_start[byte] : bucket_end[byte]] = _sort_by_prefix(
            prefixes, s_buckets[byte]
        )

    # Stage 2: put the L-type predecessor of each scanned suffix in its bucket's next free slot.
    next_slot = bucket_end - bucket_sizes
    l_run_lengths = np.zeros(len(text), np.int32)
    l_run_lengths[runs[1:] - 1] = np.diff(runs) * ~is_s_type[runs[:-1]]

    def induce(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[l_run_lengths[predecessors] > 0]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        counts = np.bincount(text[predecessors], minlength=_ALPHABET_SIZE)
        slot_offsets = next_slot - (np.cumsum(counts) - counts)
        order[np.arange(len(predecessors)) + np.repeat(slot_offsets, counts)] = (
            predecessors
        )
        next_slot[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        start = bucket_end[byte] - bucket_sizes[byte]
        run_ends = order[start : next_slot[byte]]
        order[start : s_start[byte]] = _induce_l_type_suffixes(
            run_ends, l_run_lengths[run_ends]
        )
        induce(order[start : bucket_end[byte]])
    return order


def adjacent_common_prefixes(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array, capped at `depth` bytes.

    Each entry compares a suffix in `order` with the one before it.
    """
    prefixes = _prefix_view(text, depth + 1)
    lcp = np.zeros(len(order), np.int32)
    for start in range(1, len(order), _ROW_BATCH_SIZE):
        batch = prefixes[order[start - 1 : start + _ROW_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _ROW_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp
