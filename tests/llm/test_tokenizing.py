import json
import random
import string
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kilowatch.llm.tokens import word_cache
from kilowatch.llm.tokens.plain_words import is_plain
from kilowatch.llm.tokens.tokenizing import PackedTokenizer
from kilowatch.llm.tokens.vocabularies import WORD_TOKENIZER_FILE, vocabulary_file
from tests.llm.support import prose


@pytest.fixture(scope="module")
def definition():
    return Path(vocabulary_file(WORD_TOKENIZER_FILE)).read_text(encoding="utf-8")


def assert_ids_match_reference(tokenizer, definition, texts):
    encode = Tokenizer.from_str(definition).encode
    for text, packed_ids in zip(
        texts, tokenizer.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert (
            np.frombuffer(packed_ids, "<u2").tolist()
            == encode(text, add_special_tokens=False).ids
        )


def test_plain_words_match_reference_without_library_fallback(definition, monkeypatch):
    characters = pa.array(map(chr, range(0xD800)))
    letters = characters.filter(is_plain(characters)).to_pylist()
    rng = random.Random(1)
    # Synthetic words: every plain letter, runs with overlapping BPE merges, and random strings.
    texts = [f"{x} {x * 7}... a{x} {x}e?!" for x in letters] + [
        prose(1, 3000),
        "a" * 24,
    ]
    for alphabet in (letters, "etaoinshrETA"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 24))) for _ in range(3000)
        ]
    tokenizer = PackedTokenizer(definition)
    monkeypatch.setattr(tokenizer, "_tokenizer", None)
    assert_ids_match_reference(tokenizer, definition, texts)


def test_trailing_punctuation_does_not_require_library_fallback(
    definition, monkeypatch
):
    punctuation = string.punctuation.replace("<", "")
    suffixes = [
        "".join(suffix)
        for size in (1, 2, 3)
        for suffix in product(punctuation, repeat=size)
    ]
    tokenizer = PackedTokenizer(definition)
    monkeypatch.setattr(tokenizer, "_tokenizer", None)
    assert_ids_match_reference(tokenizer, definition, [f"Said{x} s" for x in suffixes])


def test_bpe_merge_looks_up_only_adjacent_pairs(definition, monkeypatch):
    tokenizer = PackedTokenizer(definition)
    pair_lookups = []
    original_get_indexer = tokenizer._plain._pairs.get_indexer
    index_spy = SimpleNamespace(
        get_indexer=lambda pairs: pair_lookups.extend(pairs)
        or original_get_indexer(pairs)
    )
    monkeypatch.setattr(tokenizer._plain, "_pairs", index_spy)
    # Synthetic words at the length limits of the plain-word fast path.
    text = "internationalisationists " + "Я" * 24 + " so" + "!." * 12
    assert_ids_match_reference(tokenizer, definition, [text])
    assert 0 < len(pair_lookups) <= 2 * len(text.encode())


def test_non_plain_words_match_reference_alone_and_mixed_with_plain_words(definition):
    # Synthetic edge-case words.
    edge_case_text = (
        "İz. it's é, ΟΔΟΣ 12 a.b ... x×y a\0 so.... <|endoftext|> 東京。 " + "a" * 25
    )
    tokenizer = PackedTokenizer(definition)
    assert_ids_match_reference(tokenizer, definition, [edge_case_text])
    assert_ids_match_reference(
        tokenizer, definition, [f"Ab (c) de, {edge_case_text} f7 Мир!", " ", ""]
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0].update(
            pattern={"Regex": r"\S+"}
        ),
        lambda config: config["added_tokens"][0].update(content="ka"),
    ],
)
def test_modified_tokenizer_config_matches_reference(definition, change):
    change(config := json.loads(definition))
    modified_definition = json.dumps(config)
    assert_ids_match_reference(
        PackedTokenizer(modified_definition), modified_definition, [prose(2)]
    )


def make_recording_byte_encoder(id_type, requested_words):
    """Return a stub encoder that records its inputs and emits one ID per byte, skipping "x"."""

    def encode(words):
        requested_words.extend(words.to_pylist())
        ids_per_word = ([*word.replace(b"x", b"")] for word in words.to_pylist())
        return pa.array([np.array(ids, id_type).tobytes() for ids in ids_per_word])

    return encode


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
@pytest.mark.parametrize("slot_bits", [1, 12])
def test_word_cache_returns_correct_ids_despite_slot_collisions(
    monkeypatch, id_type, slot_bits
):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", slot_bits)
    monkeypatch.setattr(word_cache, "_WORDS_AT_ONCE", 7)
    # Synthetic words that differ only by suffix, sized around a cache slot's byte and ID limits.
    words = [
        x * size + suffix
        for x in "xa\0"
        for size in range(19)
        for suffix in ("", "b", "é", "\x1c")
    ]
    rng = random.Random(2)
    cache = word_cache.WordCache(np.dtype(id_type))
    texts = [
        rng.choice(string.whitespace).join(rng.choices(words, k=i % 9))
        for i in range(900)
    ]
    for batch in (["\0" * 16], texts, ["", " \n"], []):
        encoded = cache.encode(
            pa.array(batch, pa.string()), make_recording_byte_encoder(id_type, [])
        )
        expected = [
            [*b"".join(text.replace("x", "").encode().split())] for text in batch
        ]
        assert [
            np.frombuffer(ids, id_type).tolist() for ids in encoded.to_pylist()
        ] == expected


def test_cached_words_are_not_reencoded():
    cache = word_cache.WordCache(np.dtype("<u2"))
    requested_words = []
    for texts in (["one two one", "two"], ["two three\none"]):
        cache.encode(
            pa.array(texts), make_recording_byte_encoder("<u2", requested_words)
        )
    assert requested_words == [b"one", b"two", b"three"]
