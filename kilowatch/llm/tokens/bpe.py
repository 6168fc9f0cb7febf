"""Byte-level byte-pair encoding (BPE) from a merge ranks file, producing the same ids as tiktoken.

The bytes of a pre-token form a linked list, and every mergeable adjacent pair goes into a priority
queue ordered by rank. Each merge relinks the list and enqueues the two new pairs; stale entries
are skipped when dequeued. Nothing is rescanned, so a million-byte pre-token costs about the same
per byte as a short word.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.errors import ModelError
from kilowatch.llm.common.arrays import unflatten_binary, flatten_binary, slice_by_size
from kilowatch.llm.tokens.memo import (
    TEXT_BATCH_BYTES,
    encode_by_word,
    create_word_cache,
)
from kilowatch.llm.tokens.rank_queue import RankQueue

# The GPT-2 pattern that splits a text into pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SENTINEL = -1
_TEXT_BATCH_SIZE = 32
_BYTES_PER_QUEUE = 1 << 14
_WORD_LIST_TYPE = pa.list_(pa.string())


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a `.tiktoken` file with one Base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ModelError(f"{path} lacks a token for some byte")
    return ranks


class BytePairCodec:
    """In-process BPE encoder and decoder. Ids are packed as little-endian 32-bit integers."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        memo: dict | None = None,
    ) -> None:
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._ranks = ranks
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._split = regex.compile(pattern).findall
        self._memo = memo or create_word_cache()

    def encode(self, texts: Iterable[str | None]) -> pa.Array:
        """Encode each text as packed token ids."""
        pre_tokens = (self._split(text or "") for text in texts)
        chunks = iter(lambda: list(islice(pre_tokens, _TEXT_BATCH_SIZE)), [])
        word_lists = pa.chunked_array(
            (pa.array(chunk, _WORD_LIST_TYPE) for chunk in chunks), _WORD_LIST_TYPE
        )
        return encode_by_word(
            word_lists.combine_chunks(), self._encode_pre_tokens, self._memo
        )

    def decode(self, packed_ids: bytes | None) -> bytes:
        """Decode packed token ids to bytes. Raise `IndexError` for an out-of-vocabulary id."""
        tokens = self._tokens.take(np.frombuffer(packed_ids or b"", "<u4"))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return flatten_binary(tokens)[0].tobytes()

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        batches = slice_by_size(
            pc.binary_length(pre_tokens).to_numpy(), _BYTES_PER_QUEUE
        )
        return pa.concat_arrays(
            [self._encode_together(pre_tokens[b].to_pylist()) for b in batches]
        )

    def _encode_together(self, pre_tokens: Sequence[bytes]) -> pa.Array:
        """Encode a batch of pre-tokens with one queue to amortize the cost of opening a bucket."""
        bounds = list(accumulate(map(len, pre_tokens), initial=0))
        ids = np.array(self._merge(b"".join(pre_tokens), bounds))
        # A pre-token in the vocabulary maps directly to its id, even if no merges produce it.
        for start, pre_token in zip(bounds, pre_tokens):
            if pre_token in self._ranks:
                ids[start], ids[start + 1 : start + len(pre_token)] = (
                    self._ranks[pre_token],
                    _SENTINEL,
                )
        starts = np.flatnonzero(ids != _SENTINEL)
        return unflatten_binary(
            ids[starts].astype("<u4"), np.searchsorted(starts, bounds)
        )

    def _merge(self, data: bytes, bounds: list[int]) -> list[int]:
        """Return the token id starting at each byte, or `_SENTINEL`. No token crosses `bounds`."""
        size = len(data)
        queue = RankQueue(len(self._tokens))
        get_rank, push = self._ranks.get, queue.push
        ids = [self._byte_ids[byte] for byte in data]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        is_boundary = [False] * (size + 1)
        pair_rank = [get_rank(data[pos : pos + 2]) for pos in range(size)]
        for bound in bounds:
            is_boundary[bound], pair_rank[bound - 1] = True, None
        for pos, rank in enumerate(pair_rank):
            if rank is not None:
                push(rank, pos)

        for rank, pos in queue.drain():
            if pair_rank[pos] != rank:
                continue
            right = next_pos[pos]
            next_pos[pos] = end = next_pos[right]
            ids[pos], ids[right] = rank, _SENTINEL
            pair_rank[pos] = pair_rank[right] = None
            if not is_boundary[end]:
                prev_pos[end] = pos
                pair_rank[pos] = rank = get_rank(data[pos : next_pos[end]])
                if rank is not None:
                    push(rank, pos)
            if not is_boundary[pos]:
                left = prev_pos[pos]
                pair_rank[left] = rank = get_rank(data[left:end])
                if rank is not None:
                    push(rank, left)
        return ids


def _broadcast_settings(df: DataFrame, ranks_file: str, pattern: str) -> Broadcast:
    settings = {
        "ranks": read_ranks(ranks_file),
        "pattern": pattern,
        "memo": create_word_cache(),
    }
    return df.sparkSession.sparkContext.broadcast(settings)


def _iter_values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column of packed little-endian unsigned 32-bit integers.

    If `round_trip` is set, also add a `decoded` column with the ids decoded back to bytes. There
    are no special tokens. Null or empty text produces no ids. Rows are encoded independently
    without deduplication, and existing columns with the same names are replaced.
    """
    settings = _broadcast_settings(docs, ranks_file, pattern)

    @F.arrow_udf("token_ids binary, decoded binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(**settings.value)
        for texts in batches:
            for rows in slice_by_size(
                pc.binary_length(texts).fill_null(0).to_numpy(), TEXT_BATCH_BYTES
            ):
                ids = codec.encode(_iter_values(texts[rows]))
                decoded = [
                    codec.decode(packed) if round_trip else None
                    for packed in _iter_values(ids)
                ]
                columns = [ids, pa.array(decoded, pa.binary())]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    output_columns = ["token_ids", "decoded"] if round_trip else ["token_ids"]
    encoded_df = docs.withColumn("token_ids", encode_udf(F.make_valid_utf8("text")))
    return encoded_df.withColumns(
        {name: F.col("token_ids")[name] for name in output_columns}
    )


def decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null ids decode to empty bytes."""
    settings = _broadcast_settings(df, ranks_file, SPLIT_PATTERN)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(**settings.value)
        for packed_ids in batches:
            yield pa.array(map(codec.decode, _iter_values(packed_ids)), pa.binary())

    return df.withColumn("decoded", decode_udf("token_ids"))
