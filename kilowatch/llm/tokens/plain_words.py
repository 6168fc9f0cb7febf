"""Vectorized encoding of plain words for lowercasing, word-level BPE tokenizers.

A plain word consists of Latin or Cyrillic letters with optional trailing punctuation. These
tokenizers only lowercase it and split off the punctuation, leaving just the BPE merges to apply.
"""

import re
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kilowatch.llm.common.arrays import unflatten_binary, flatten_binary

# Exclude "<", which appears in every added token.
_PUNCTUATION = string.punctuation.replace("<", "")
# Exclude the dotted capital I (U+0130), which lowercases to two characters.
_PLAIN_WORD_PATTERN = (
    f"^[A-Za-zÀ-ÖØ-öø-įı-žЀ-ҁ]{{1,24}}[{re.escape(_PUNCTUATION)}]{{0,24}}$"
)
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MODEL = {"type": "BPE", "end_of_word_suffix": "</w>"}
_OTHER_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Separator between pre-tokens. It is numbered after the 512 byte tokens and never merges.
_GAP = 512
# Pairs are prioritized by merge rank, then by position within a pre-token (at most 48 bytes).
_POSITION_BITS = 6
_NO_MERGE = (1 << 32) - (1 << _POSITION_BITS)
_WORDS_AT_ONCE = 1 << 13


def _byte_tokens() -> list[str]:
    """Return the 256 byte-level tokens followed by their end-of-word variants."""
    unprintable = [*range(33), *range(127, 161), 173]
    tokens = [
        chr(256 + unprintable.index(b) if b in unprintable else b) for b in range(256)
    ]
    return tokens + [token + _MODEL["end_of_word_suffix"] for token in tokens]


def is_plain(words: pa.Array) -> pa.Array:
    """Return a mask of the words that `PlainWordEncoder` can encode."""
    return pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD_PATTERN)


class PlainWordEncoder:
    """Applies the BPE merges of a library-serialized tokenizer definition accepted by `suits`."""

    def __init__(self, definition: dict, id_type: np.dtype) -> None:
        vocab = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        self._id_type = id_type
        self._gap = max(vocab.values()) + 1
        self._byte_ids = np.array(
            [*(vocab[token] for token in _byte_tokens()), self._gap], np.int32
        )
        self._radix = np.int64(self._gap + 1)
        self._pairs = pd.Index(
            [vocab[left] * self._radix + vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        left_ids, right_ids = np.meshgrid(self._byte_ids, self._byte_ids, indexing="ij")
        self._byte_priorities = self._priorities(left_ids.ravel(), right_ids.ravel())

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer has exactly the pipeline known to be safe for plain words."""
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        return (
            (definition["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (definition["pre_tokenizer"] or {}).get("pretokenizers")
            == _PRE_TOKENIZERS
            and all(model.get(name) == value for name, value in _MODEL.items())
            and not any(map(model.get, _OTHER_MODEL_OPTIONS))
            and all("<" in token["content"] for token in added_tokens)
            and model["vocab"].keys() >= {*_byte_tokens()}
            and len({*map(tuple, model["merges"])}) == len(model["merges"])
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each plain word as packed token ids."""
        # Batch by length, since words of similar length need a similar number of merges.
        order = np.argsort(
            pc.binary_length(words).to_numpy().astype(np.uint8), kind="stable"
        )
        words, starts = words.take(order), range(0, len(words), _WORDS_AT_ONCE)
        chunks = [
            self._encode(words[start : start + _WORDS_AT_ONCE]) for start in starts
        ]
        return (
            pa.chunked_array(chunks, pa.binary())
            .combine_chunks()
            .take(np.argsort(order))
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(words.cast(pa.string()))
        data, offsets = flatten_binary(lowercased)
        letter_bytes = pc.binary_length(
            pc.ascii_rtrim(lowercased, _PUNCTUATION)
        ).to_numpy()
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = is_last[offsets[:-1] + letter_bytes - 1] = True
        ends = np.flatnonzero(is_last) + 1
        tokens = np.insert(data + is_last * np.uint16(256), ends, _GAP)
        ids = self._merge(tokens, np.diff(ends, prepend=0) + 1)
        is_token = ids != self._gap
        word_ends = offsets[1:] + np.cumsum(1 + (letter_bytes < np.diff(offsets)))
        bounds = np.append(0, np.cumsum(is_token, dtype=np.int32).take(word_ends - 1))
        return unflatten_binary(ids.compress(is_token).astype(self._id_type), bounds)

    def _priorities(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        # A pair with no merge rule has rank -1, which wraps to the largest unsigned value.
        ranks = self._pairs.get_indexer(left_ids * self._radix + right_ids)
        return ranks.astype(np.uint32) << _POSITION_BITS

    def _merge(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge the byte tokens of separator-terminated pre-tokens and return the token ids.

        Each iteration merges the best pair in every pre-token and looks up only the two adjacent
        pairs. Slots vacated by a merge are filled with the separator id.
        """
        starts = np.cumsum(sizes) - sizes
        count = len(sizes)
        pre_token_indices = np.repeat(np.arange(count), sizes)
        flat_indices = np.arange(len(tokens))
        positions = (flat_indices - starts.take(pre_token_indices)).astype(np.uint8)
        pair_priorities = self._byte_priorities.take(
            tokens * np.intp(_GAP + 1) + np.roll(tokens, -1)
        )
        # Flattened matrix with one row per position and one column per pre-token.
        priorities = np.full(sizes.max() * count, _NO_MERGE, np.uint32)
        priorities[positions * np.intp(count) + pre_token_indices] = (
            pair_priorities | positions
        )
        # Each token's width in bytes is stored at both its first and last byte.
        ids = self._byte_ids.take(tokens)
        widths = np.ones(len(tokens), np.uint8)
        while True:
            best = priorities.reshape(-1, count).min(axis=0)
            if not len(active := np.flatnonzero(best < _NO_MERGE)):
                return ids
            best = best.take(active).astype(np.intp)
            pos = best & (1 << _POSITION_BITS) - 1
            merged = self._merged.take(best >> _POSITION_BITS)
            left = starts.take(active) + pos
            prev_width = widths.take(left - 1)
            left_width = widths.take(left)
            merged_width = left_width + widths.take(left + left_width)
            ids[left], ids[left + left_width] = merged, self._gap
            widths[left] = widths[left + merged_width - 1] = merged_width
            left_ids = np.concatenate([ids.take(left - prev_width), merged])
            right_ids = np.concatenate([merged, ids.take(left + merged_width)])
            # Position -1 wraps around to the last row, which never contains a pair.
            pair_positions = np.stack([pos - prev_width, pos])
            pair_priorities = self._priorities(left_ids, right_ids).reshape(2, -1)
            priorities[pair_positions * count + active] = (
                pair_priorities | pair_positions.astype(np.uint32)
            )
            priorities[(pos + left_width) * count + active] = _NO_MERGE
