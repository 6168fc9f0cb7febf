"""Pack documents into training sequences so that related documents share a context window.

Documents are split into passages of at most one window and partitioned into size-limited shards.
Each shard has a BM25 index weighted by corpus-wide term statistics. Passages with similar
vocabularies are co-located only to speed up scoring. A seed passage starts a window and queries
every shard with all its terms; its top-scoring unused neighbours fill the window. The passage that
overflows is split and its remainder stays available, so only the final window needs padding.

Seeds are queried in batches and processed sequentially. If earlier seeds have consumed too many of
a seed's hits, it is retried in a later batch rather than packed with lower-scoring neighbours. This
exact search is quadratic in corpus size, although upper-bound pruning skips most of the scoring.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.errors import SettingsError
from kilowatch.llm.common.arrays import (
    unflatten_binary,
    flatten_binary,
    ragged_range,
    slice_by_size,
)
from kilowatch.llm.tokens.bm25 import CorpusStatistics, unpack_ids
from kilowatch.llm.tokens.memo import TEXT_BATCH_BYTES
from kilowatch.llm.tokens.retrieval import ShardedIndex
from kilowatch.llm.tokens.tokenizing import LazyTokenizer, smallest_id_dtype
from kilowatch.session import create_small_df
from kilowatch.storage.scratch import new_folder, checkpoint_and_clean_shuffle

_SHARDS_PER_TASK = 256
_SHARDS_PER_POOL = 8
_MIN_POOLS = 24
# Min and max seeds per batch. Each batch scans the whole index, so its size scales with the corpus.
_SEED_BATCH_SIZES = (4096, 16384)
_PASSAGES_PER_SEED = 16
_HITS_AT_ONCE = 1 << 21
_PASSAGES_SCHEMA = "doc_id bigint, shares_id boolean, start bigint, doc_tokens bigint, topic bigint, ids binary"
_TERM_COUNTS_SCHEMA = (
    "term bigint, holders bigint, topic_passages bigint, topic_tokens bigint"
)
_PLACEMENT_COLUMNS = ("number", "remaining", "length", "sequence_id", "offset")


class PackingSettings(NamedTuple):
    """Context window size, end-of-document token id and approximate token limit per shard."""

    window: int = 2048
    end_id: int = 1
    shard_tokens: int = 2_000_000


def _get_vocabulary_size(spark: SparkSession, shared: Broadcast) -> int:
    """Read the vocabulary size on an executor, as the driver would retain tokenizer memory."""

    def read_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"size": [shared.value.loaded.vocabulary_size]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(read_size, "size bigint")
        .collect()[0][0]
    )


def _tokenize(
    shared: Broadcast, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into passages with a MinHash `topic`, which similar ones tend to share."""
    tokenizer = shared.value.loaded
    end_token = np.array([settings.end_id], tokenizer.id_type).tobytes()
    permutation = (
        np.random.default_rng(0).permutation(tokenizer.vocabulary_size).astype(np.int32)
    )
    permutation[settings.end_id] = tokenizer.vocabulary_size - 1
    for batch in batches:
        for rows in slice_by_size(
            np.diff(flatten_binary(batch["text"])[1]), TEXT_BATCH_BYTES
        ):
            doc_ids = batch["doc_id"][rows].to_pylist()
            id_counts = Counter(doc_ids)
            encoded = pc.binary_join_element_wise(
                tokenizer.encode(batch["text"][rows]), end_token, b""
            )
            data, offsets = flatten_binary(encoded)
            ids = data.view(tokenizer.id_type)
            offsets = offsets // tokenizer.id_type.itemsize
            passage_counts = -(-np.diff(offsets) // settings.window)
            doc_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
            starts = (
                ragged_range(np.zeros_like(passage_counts), passage_counts)
                * settings.window
            )
            flat_starts = offsets[doc_indices] + starts
            passages = {
                "doc_id": batch["doc_id"][rows].take(doc_indices),
                "shares_id": np.array([id_counts[doc_id] > 1 for doc_id in doc_ids])[
                    doc_indices
                ],
                "start": starts,
                "doc_tokens": np.diff(offsets)[doc_indices],
                "topic": np.minimum.reduceat(permutation.take(ids), flat_starts).astype(
                    np.int64
                ),
                "ids": unflatten_binary(ids, np.append(flat_starts, len(ids))),
            }
            yield pa.record_batch(passages)
    # Python workers are reused, so release Arrow's pooled memory for later tasks.
    pa.default_memory_pool().release_unused()


def _count_terms(
    vocabulary_size: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count passages per term, and passages and tokens per topic, within one partition."""
    counts = np.zeros((3, vocabulary_size), np.int64)
    doc_freqs, topic_passages, topic_tokens = counts
    for batch in batches:
        for topic, ids in zip(
            batch["topic"].to_pylist(), unpack_ids(batch["ids"], id_type)
        ):
            # NumPy increments a repeated index only once, so each term counts once per passage.
            doc_freqs[ids.astype(np.intp)] += 1
            topic_passages[topic] += 1
            topic_tokens[topic] += len(ids)
    nonzero = np.flatnonzero(counts.any(axis=0))
    names = ["term", "holders", "topic_passages", "topic_tokens"]
    yield pa.record_batch([nonzero, *(column[nonzero] for column in counts)], names)


def _aggregate_corpus_counts(
    passages: DataFrame, vocabulary_size: int, id_type: np.dtype
) -> np.ndarray:
    """Sum `_count_terms` over all partitions. The result size is bounded by the vocabulary."""
    count_fn = partial(_count_terms, vocabulary_size, id_type)
    partial_counts = passages.select("topic", "ids").mapInArrow(
        count_fn, _TERM_COUNTS_SCHEMA
    )
    terms, *totals = (
        partial_counts.groupBy("term").sum(*partial_counts.columns[1:]).toArrow()
    )
    counts = np.zeros((3, vocabulary_size), np.int64)
    counts[:, terms.to_numpy()] = [column.to_numpy() for column in totals]
    return counts


def _assign_shards(
    passages: DataFrame, topic_sizes: np.ndarray, num_shards: int
) -> DataFrame:
    """Range-partition passages by topic into balanced shards. Large topics span several shards."""
    total = max(1, int(topic_sizes.sum()))
    widths = topic_sizes * (num_shards / total)
    ranges = {
        "topic": np.arange(len(widths)),
        "low": np.cumsum(widths) - widths,
        "width": widths,
    }
    ranges_df = passages.sparkSession.createDataFrame(
        pa.table(ranges).filter(topic_sizes > 0)
    )
    fraction = "(pmod(xxhash64(doc_id, start, salt), 1000000000) + 0.5D) / 1e9"
    return (
        passages.join(F.broadcast(ranges_df), "topic")
        .withColumn("shard", F.expr(f"int(low + width * {fraction})"))
        .select("shard", "key", "doc_id", "start", "doc_tokens", "ids")
    )


def fill_windows(index: ShardedIndex, window: int) -> Iterator[list[np.ndarray]]:
    """Yield the packed windows for each batch of seeds.

    Each window has three rows: passage numbers, tokens remaining beforehand, and tokens consumed.
    """
    max_batch_size = int(
        np.clip(len(index.lengths) // _PASSAGES_PER_SEED, *_SEED_BATCH_SIZES)
    )
    remaining = index.lengths.copy()
    batch_size = max_batch_size
    while num_available := np.count_nonzero(remaining):
        remainders = np.flatnonzero((remaining > 0) & (remaining < index.lengths))[
            :batch_size
        ]
        unused = np.flatnonzero(remaining == index.lengths)
        # Sample seeds evenly across the corpus so they rarely compete for the same neighbours.
        num_new = min(len(unused), batch_size - len(remainders))
        seeds = np.append(
            remainders, unused[np.arange(num_new) * len(unused) // max(1, num_new)]
        )
        top_k = int(min(num_available, max(_HITS_AT_ONCE, window) // len(seeds)))
        windows, num_deferred = [], 0
        for seed, hits in zip(
            seeds, index.neighbours(seeds, remaining > 0, top_k), strict=True
        ):
            if not remaining[seed]:
                continue
            members = np.append(seed, hits[(remaining[hits] > 0) & (hits != seed)])
            ends = np.cumsum(remaining[members])
            if ends[-1] < window and top_k < num_available:
                num_deferred += 1
                continue
            members = members[: np.searchsorted(ends, window) + 1]
            consumed = np.diff(np.minimum(ends[: len(members)], window), prepend=0)
            windows.append(np.stack([members, remaining[members], consumed]))
            remaining[members] -= consumed
        yield windows
        # Smaller batches get more hits per seed, and a single seed always gets enough.
        if 2 * num_deferred > len(seeds):
            batch_size = max(1, len(seeds) // 2)
        elif 8 * num_deferred < len(seeds):
            batch_size = min(max_batch_size, 2 * batch_size)


def _compute_placements(
    spark: SparkSession, index: ShardedIndex, first_run: int, settings: PackingSettings
) -> DataFrame:
    """Assign chunks of indexed passages to sequences, writing out each batch before the next."""
    path = new_folder(spark, "places")
    schema = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    if not len(index.lengths):
        return create_small_df(spark, [], schema).withColumnRenamed("number", "key")
    sequence_id, run_size = first_run << 32, 0
    for windows in fill_windows(index, settings.window):
        placements = []
        for members, remaining, consumed in windows:
            size = _shard_weight(int(consumed.sum()), len(consumed), settings)
            if run_size + size > settings.shard_tokens:
                sequence_id = ((sequence_id >> 32) + 1) << 32
                run_size = 0
            offsets = np.cumsum(consumed) - consumed
            placements.append(
                np.stack(
                    [
                        members,
                        remaining,
                        consumed,
                        np.full(len(consumed), sequence_id),
                        offsets,
                    ]
                )
            )
            sequence_id = sequence_id + 1
            run_size = run_size + size
        if placements:
            batch_df = spark.createDataFrame(
                pa.table([*np.hstack(placements)], _PLACEMENT_COLUMNS)
            )
            batch_df.coalesce(1).write.mode("append").parquet(path)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .join(index.numbers(), "number")
        .drop("number")
    )


def _full_window_placements(passages: DataFrame, window: int) -> DataFrame:
    """Assign each passage that fills a whole window to its own sequence."""
    rank = "row_number() OVER (PARTITION BY shard ORDER BY doc_id, start, doc_tokens, digest)"
    return passages.withColumn("digest", F.xxhash64("ids")).selectExpr(
        "key",
        f"{window}L AS remaining",
        f"{window}L AS length",
        f"shiftleft(bigint(shard), 32) + {rank} - 1 AS sequence_id",
        "0L AS offset",
    )


def _shard_weight[T: (int, np.ndarray)](
    tokens: T, passages: T, settings: PackingSettings
) -> T:
    """Return the token count plus a per-passage overhead that limits tiny documents per shard."""
    return tokens + passages * (settings.window // 16)


def _build_document_chunks(
    passages: DataFrame, places: DataFrame, id_type: np.dtype
) -> DataFrame:
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(ids)
        return unflatten_binary(
            data.view(id_type).astype("<u4"), offsets // id_type.itemsize
        )

    id_bytes = id_type.itemsize
    ids = F.expr(
        f"substring(ids, int(-{id_bytes} * remaining), int({id_bytes} * length))"
    )
    return passages.join(places.hint("shuffle_hash"), "key").select(
        "doc_id",
        F.expr(f"start + length(ids) DIV {id_bytes} - remaining").alias("start"),
        *("length", "doc_tokens", "sequence_id", "offset"),
        F.arrow_udf(cast_to_uint32, "binary")(ids).alias("token_ids"),
    )


def pack_by_retrieval(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents and return one row per chunk, with its placement and `token_ids`.

    A document has `doc_tokens` tokens, including a trailing `end_id`, and each token belongs to
    exactly one chunk. A chunk contains `length` ids from document position `start`, packed as
    little-endian unsigned 32-bit integers, and is placed at `offset` in sequence `sequence_id`.
    Sequence ids are not consecutive: the upper 32 bits identify a run of sequences totalling at
    most about `shard_tokens` tokens.

    Null or empty text produces only `end_id`. All rows are packed, including duplicates and rows
    with a null id. Score ties are broken by lowest shard, then lowest `doc_id`. Columns other than
    `doc_id` and `text` are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(LazyTokenizer(definition))
    vocabulary_size = _get_vocabulary_size(docs.sparkSession, tokenizer_bc)
    if not 0 <= settings.end_id < vocabulary_size:
        raise SettingsError(
            f"the vocabulary has no id {settings.end_id} to end documents with"
        )
    id_type = smallest_id_dtype(vocabulary_size)
    passages = checkpoint_and_clean_shuffle(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
        )
        .mapInArrow(partial(_tokenize, tokenizer_bc, settings), _PASSAGES_SCHEMA)
        # Hashing `doc_id` spreads a topic over its shards deterministically. Salt duplicate ids.
        .withColumn("salt", F.when(F.col("shares_id"), F.monotonically_increasing_id()))
        .withColumn("key", F.monotonically_increasing_id())
    )
    doc_freqs, topic_passages, topic_tokens = _aggregate_corpus_counts(
        passages, vocabulary_size, id_type
    )
    corpus = CorpusStatistics(
        doc_freqs, int(topic_passages.sum()), int(topic_tokens.sum())
    )
    topic_sizes = _shard_weight(topic_tokens, topic_passages, settings)
    num_shards = max(1, math.ceil(topic_sizes.sum() / settings.shard_tokens))
    num_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        num_shards // _SHARDS_PER_TASK,
    )
    sharded_df = _assign_shards(passages, topic_sizes, num_shards)
    is_short = F.length("ids") < settings.window * id_type.itemsize
    pool_size = min(_SHARDS_PER_POOL, max(1, num_shards // _MIN_POOLS))
    short_df = sharded_df.filter(is_short).withColumn(
        "pool", F.expr(f"int(shard DIV {pool_size})")
    )
    pooled_df = short_df.repartitionById(
        min(math.ceil(num_shards / pool_size), num_tasks), "pool"
    )
    index = ShardedIndex(pooled_df.sortWithinPartitions("pool"), id_type, corpus)
    short_placements = _compute_placements(
        docs.sparkSession, index, num_shards, settings
    )
    full_placements = _full_window_placements(
        sharded_df.filter(~is_short), settings.window
    )
    return _build_document_chunks(
        passages, short_placements.unionByName(full_placements), id_type
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group chunks into one unpadded row per sequence, with `doc_ids`, `offsets` and `token_ids`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.token_ids, X'', (head, tail) -> concat(head, tail)) AS token_ids",
        )
    )
