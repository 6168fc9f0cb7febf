import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kilowatch.llm import queries
from kilowatch.llm.tokens import bpe, memo
from kilowatch.llm.tokens.rank_queue import RankQueue
from kilowatch.llm.tokens.vocabularies import BYTE_RANKS_FILE, vocabulary_file
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(vocabulary_file(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return reference_encoder(ranks)


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9))))
def test_queue_sorts_by_rank_and_position(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("ab '\n\t1é\x1c\x85\xa0")))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(texts).to_pylist()
    assert ids == [expected_ids(text) for text in texts]
    assert [codec.decode(packed).decode() for packed in ids] == texts


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ")),
)
def test_merges_match_tiktoken_for_arbitrary_rank_order(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    actual = bpe.BytePairCodec(ranks).encode(texts).to_pylist()
    assert actual == [*map(reference_encoder(ranks), texts)]


def test_cache_eviction_does_not_change_token_ids(ranks, expected_ids, monkeypatch):
    monkeypatch.setattr(memo, "_MEMO_BYTES", 5000)
    texts = [prose(seed) for seed in range(40)]
    cache = memo.create_word_cache()
    codec = bpe.BytePairCodec(ranks, memo=cache)
    actual = [codec.encode([text])[0].as_py() for text in texts]
    assert actual == [expected_ids(text) for text in texts]
    assert len(cache["codes"]) < 300


def test_round_trip_query_matches_tiktoken(
    spark, larger_dir, given_texts, expected_ids
):
    actual = collect_by_id(queries.token_round_trip(spark, larger_dir))
    for doc_id, text in given_texts:
        ids = expected_ids(text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        assert actual[doc_id] == (doc_id, len(ids) // 4, *digests)


def test_round_trips_edge_case_rows_and_long_pre_tokens(spark, expected_ids):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    rows = [*enumerate([None, "", "<|endoftext|>", "a" * 30_001, long_word, "x"])]
    rows += [(5, "x"), (None, "y")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "token_ids decoded"
    )
    path = vocabulary_file(BYTE_RANKS_FILE)
    actual = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(np.array([10**6], "<u4").tobytes())


def test_encode_returns_no_rows_for_empty_input(spark):
    assert (
        bpe.encode(
            create_documents_df(spark, []), vocabulary_file(BYTE_RANKS_FILE)
        ).collect()
        == []
    )
