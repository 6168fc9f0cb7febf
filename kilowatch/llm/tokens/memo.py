"""Batch word encoding with a size-limited cache to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilowatch.llm.common.arrays import unflatten_binary, flatten_binary

# Larger batches have a lower proportion of distinct words to encode.
TEXT_BATCH_BYTES = 8 << 20

_MEMO_BYTES = 48 << 20


def create_word_cache() -> dict[str, pa.Array]:
    """Create an empty cache. It is plain data, so a broadcast can keep one alive per worker."""
    return {"words": pa.array([], pa.binary()), "codes": pa.array([], pa.binary())}


def _encode_with_cache(
    unique_words: pa.Array,
    encode_words: Callable[[pa.Array], pa.Array],
    memo: dict[str, pa.Array],
) -> pa.Array:
    matches = pc.index_in(memo["words"], unique_words)
    slots = np.full(len(unique_words), -1)
    slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    misses = np.flatnonzero(slots < 0)
    if not len(misses):
        return memo["codes"].take(slots)

    slots[misses] = len(memo["words"]) + np.arange(len(misses))
    words = pa.concat_arrays([memo["words"], unique_words.take(misses)])
    codes = pa.concat_arrays([memo["codes"], encode_words(words[-len(misses) :])])
    # Frequent words tend to appear early, so evict the newest entries first.
    capacity = len(words) * _MEMO_BYTES // (words.nbytes + codes.nbytes)
    memo.update(words=words[:capacity], codes=codes[:capacity])
    return codes.take(slots)


def encode_by_word(
    texts: pa.ListArray,
    encode_words: Callable[[pa.Array], pa.Array],
    memo: dict[str, pa.Array],
) -> pa.Array:
    """Return the concatenated encodings of each list of words, encoding only cache misses."""
    words = texts.flatten().cast(pa.binary()).dictionary_encode()
    data, offsets = flatten_binary(
        _encode_with_cache(words.dictionary, encode_words, memo).take(words.indices)
    )
    return unflatten_binary(
        data, offsets[np.append(0, np.cumsum(texts.value_lengths().to_numpy()))]
    )
