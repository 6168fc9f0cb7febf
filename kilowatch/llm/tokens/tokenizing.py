"""Token ids by a tokenizer file of the `tokenizers` library."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kilowatch.llm.common.arrays import unflatten_binary
from kilowatch.llm.tokens.plain_words import PlainWordEncoder, is_plain
from kilowatch.llm.tokens.word_cache import WordCache

_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's  a\tprobe,\n\n of 12 wörds \r\n"


def smallest_id_dtype(vocabulary_size: int) -> np.dtype:
    """The type in which the ids of a vocabulary are packed."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


class PackedTokenizer:
    """Gives each text's ids, without added special tokens, packed in the narrowest safe type.

    A tokenizer that drops white space is asked only for words not met lately, which is many times
    faster, and not at all for those that `PlainWords` can encode. Any other gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, on which the library's pool of threads would only spin.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = smallest_id_dtype(self.vocabulary_size)
        word_by_word = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._drops_white_space = self._ids(_PROBE_TEXT) == word_by_word
        if self._drops_white_space:
            steps = json.loads(self._tokenizer.to_str())
            self._plain = (
                PlainWordEncoder(steps, self.id_type)
                if PlainWordEncoder.suits(steps)
                else None
            )
            self._words = WordCache(self.id_type)
            # No word holds a line break, so one can separate many words in a single call.
            self._tokenizer.add_special_tokens(["\n"])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each of some texts, none of which is null."""
        if self._drops_white_space:
            return self._words.encode(texts, self._encode_words)
        ids = (
            np.array(self._ids(text), self.id_type).tobytes()
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.binary())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._plain is None:
            return self._ask_library(words)
        plain = is_plain(words)
        others = self._ask_library(words.filter(pc.invert(plain)))
        codes = pa.concat_arrays([others, self._plain.encode(words.filter(plain))])
        return codes.take(pc.rank(plain, tiebreaker="first").to_numpy() - 1)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return words
        calls = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(calls, words.cast(pa.string())), "\n"
        )
        ids = np.concatenate(
            [np.array(self._ids(f"{x}\n"), np.int32) for x in lines.to_pylist()]
        )
        is_break = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_break) - np.arange(len(words))
        return unflatten_binary(ids[~is_break].astype(self.id_type), np.append(0, ends))


class LazyTokenizer:
    """A definition to be broadcast. Each worker loads it once, and keeps the words it has met."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def loaded(self) -> PackedTokenizer:
        """The tokenizer itself."""
        return PackedTokenizer(self._definition)
