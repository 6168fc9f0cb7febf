"""Encode texts word by word, caching token ids in a fixed-size, direct-mapped hash table.

Each word hashes to one slot, which stores the word itself, so collisions never cause false hits.
A word that has been evicted, or is too long for a slot, is simply re-encoded.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilowatch.llm.common.arrays import unflatten_binary, flatten_binary, ragged_range

_SLOT_BITS = 21
_WORDS_AT_ONCE = 1 << 18
_KEY_BYTES = 16
_ID_BYTES = 16
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SPACE = ord(" ")

type WordEncoder = Callable[[pa.Array], pa.Array]


class WordCache:
    """A cache of token ids by word. Each slot stores the word's key, its ids, then the id count."""

    def __init__(self, id_type: np.dtype) -> None:
        self._id_type = id_type
        self._first_id = _KEY_BYTES // id_type.itemsize
        self._slots = np.zeros(1 << _SLOT_BITS, f"V{_KEY_BYTES + _ID_BYTES}")

    def encode(self, texts: pa.Array, encode_words: WordEncoder) -> pa.Array:
        """Split each text on ASCII whitespace and return the packed token ids of its words."""
        data, offsets = flatten_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        ids = [np.empty(0, self._id_type)]
        ends = [np.zeros(1, np.int64)]
        for batch_start in range(0, len(starts), _WORDS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WORDS_AT_ONCE)
            batch_data = data[starts[batch_start] : stops[batch][-1]]
            lengths = stops[batch] - starts[batch]
            relative_starts = starts[batch] - starts[batch_start]
            batch_ids, counts = self._look_up(
                batch_data, relative_starts, lengths, encode_words
            )
            ids.append(batch_ids)
            ends.append(ends[-1][-1] + np.cumsum(counts))
        return unflatten_binary(
            np.concatenate(ids), np.concatenate(ends)[starts.searchsorted(offsets)]
        )

    def _look_up(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        encode_words: WordEncoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated ids and per-word counts, encoding and caching misses."""
        keys = _keys(data, starts, lengths)
        hashes = keys[:, 0] * _MULTIPLIERS[0] + keys[:, 1] * _MULTIPLIERS[1]
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots).view(self._id_type).reshape(len(slots), -1)
        cached = entries.view(np.uint64)
        key_mismatch = (cached[:, 0] != keys[:, 0]) | (cached[:, 1] != keys[:, 1])
        ids = entries.ravel()
        counts = entries[:, -1].astype(np.int64)
        id_starts = np.arange(self._first_id, entries.size, entries.shape[1])
        if len(misses := np.flatnonzero(key_mismatch | (lengths > _KEY_BYTES))):
            words = _words(data, starts[misses], lengths[misses]).dictionary_encode()
            encoded, offsets = flatten_binary(
                encode_words(words.dictionary).take(words.indices)
            )
            ids, bounds = (
                np.append(ids, encoded.view(ids.dtype)),
                offsets // ids.itemsize,
            )
            id_starts[misses], counts[misses] = entries.size + bounds[:-1], np.diff(
                bounds
            )
            max_ids = entries.shape[1] - self._first_id - 1
            cacheable = misses[
                (lengths[misses] <= _KEY_BYTES) & (counts[misses] <= max_ids)
            ]
            packed_ids = _bytes_at(
                encoded, (id_starts[cacheable] - entries.size) * ids.itemsize, _ID_BYTES
            )
            new_entries = np.hstack([keys.take(cacheable, axis=0), packed_ids]).view(
                self._id_type
            )
            new_entries[:, -1] = counts[cacheable]
            self._slots.put(slots[cacheable], new_entries.view(self._slots.dtype))
        return ids.take(ragged_range(id_starts, counts)), counts


def _words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    words_and_gaps = unflatten_binary(
        data, np.column_stack([starts, starts + lengths]).ravel()
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each word's cache key: its leading bytes, zero-padded, as two 64-bit integers."""
    # The XOR maps space to zero, so neither padding nor an empty slot can be mistaken for a word.
    return _bytes_at(data ^ _SPACE, starts, _KEY_BYTES) & _KEY_MASKS.take(
        lengths, 0, mode="clip"
    )


def _bytes_at(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Read `size` bytes at each start offset as a row of integers, zero-padded past the end."""
    windows = np.ndarray(
        len(data) + 1, f"V{size}", np.pad(data, (0, size)), strides=(1,)
    )
    return windows[starts].view(np.uint64).reshape(-1, size // 8)
