"""Exact, batched BM25 search across all shards.

Passages are numbered consecutively across shards. A hit is packed into one integer: the score bits
followed by the complement of the passage number, so better hits compare greater.

Each seed searches its own shard first. Its k-th best hit there sets a score threshold, which rises
as the other shards are searched. Passages that provably score below the threshold are pruned.

As passages are consumed, the stored index is compacted and similar shards are merged for search.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.common.arrays import (
    unflatten_binary,
    group_bounds,
    ragged_range,
    run_bounds,
    rebatch_by_group,
)
from kilowatch.llm.tokens.bm25 import (
    ROUNDING_MARGIN,
    CorpusStatistics,
    InvertedIndex,
    PreparedQueries,
    unpack_ids,
)
from kilowatch.session import session_settings
from kilowatch.storage.scratch import collected, checkpoint_and_clean_shuffle

_POSTINGS_SCHEMA = (
    "shard bigint, rows binary, sizes binary, terms binary, weights binary"
)
_SHARDS_SCHEMA = f"keys array<bigint>, lengths binary, {_POSTINGS_SCHEMA}"
_QUERIES_SCHEMA = "number bigint, terms binary, floor float"
_HITS_SCHEMA = "query bigint, hits binary"
_NEIGHBOURS_SCHEMA = "query bigint, numbers binary"
_MAX_PASSAGE_NUMBER = (1 << 32) - 1
_NO_HIT = -1
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "128"}
_CANDIDATES_PER_HIT = 8
_BLOCK_MAXIMA_PER_HIT = 3
_HIT_LISTS_PER_MERGE = 8
_MAX_CLUSTERS = 12
_MIN_PASSAGES_TO_CLUSTER = 2048
_SIMILAR_COSINE_THRESHOLD = 0.6
_PROFILE_TERMS = 1024
_PROFILE_BATCH_SIZE = 2048
_KMEANS_ITERATIONS = 12
_MERGE_COSINE_THRESHOLD = 0.8
_MOST_JOINED = 1 << 20
_MAX_BUFFER_SIZE = 1 << 21
_MAX_MERGE_GROUPS = 16
_RANKING_BATCH_SIZE = 1 << 19
# Compact the postings once those still needed fall below this fraction of those being scanned.
_REQUIRED_FRACTION = 0.4
# Every partition ranks hits for every query, so avoid spreading few passages over many partitions.
_PARTITION_TOKENS = 1 << 22

type _Numbered = tuple[np.ndarray, InvertedIndex]


def _cluster_by_vocabulary(
    passages: list[np.ndarray], corpus: CorpusStatistics
) -> np.ndarray:
    """Cluster passages by spherical k-means on the terms that split the corpus most evenly.

    Every cluster is still searched. Grouping similar passages only tightens the score bounds.
    """
    if len(passages) < _MIN_PASSAGES_TO_CLUSTER:
        return np.zeros(len(passages), np.intp)
    imbalance = np.abs(2 * corpus.passages_with_term - corpus.passages)
    term_columns = np.minimum(
        np.argsort(np.argsort(imbalance, kind="stable")), _PROFILE_TERMS
    )
    has_term = np.zeros((len(passages), _PROFILE_TERMS + 1), bool)
    for row, ids in zip(has_term, passages):
        row[term_columns.take(ids)] = True
    sample = has_term[:: 1 + len(has_term) // _PROFILE_BATCH_SIZE].astype(np.float32)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = sample[np.arange(_MAX_CLUSTERS) * len(sample) // _MAX_CLUSTERS]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (sample @ centroids.T).argmax(axis=1)
        centroids += (nearest == np.arange(_MAX_CLUSTERS)[:, None]) @ sample
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    chunks = np.array_split(has_term, 1 + len(has_term) // _PROFILE_BATCH_SIZE)
    first_similar = (centroids @ centroids.T > _SIMILAR_COSINE_THRESHOLD).argmax(axis=1)
    return first_similar[
        np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])
    ]


def _build_shard_indexes(
    id_type: np.dtype, corpus: CorpusStatistics, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sort_keys = [
        (name, "ascending")
        for name in ("shard", "doc_id", "start", "doc_tokens", "ids")
    ]
    for pools in rebatch_by_group(batches, ["pool"]):
        bounds = group_bounds(pools, ["pool"])
        for start, stop in zip(bounds, bounds[1:]):
            rows = pools[start:stop].sort_by(sort_keys)
            pool_passages = unpack_ids(rows["ids"], id_type)
            cluster_ids = _cluster_by_vocabulary(pool_passages, corpus)
            for cluster_id in np.unique(cluster_ids).tolist():
                members = np.flatnonzero(cluster_ids == cluster_id)
                passages = [pool_passages[member] for member in members.tolist()]
                shard = {
                    "keys": rows["key"].take(members).to_pylist(),
                    "lengths": np.array([*map(len, passages)], np.int32).tobytes(),
                    "shard": rows["pool"][0].as_py() * _MAX_CLUSTERS + cluster_id,
                    "rows": np.arange(len(members), dtype=np.int32).tobytes(),
                    **InvertedIndex(passages, corpus).to_row(),
                }
                yield pa.RecordBatch.from_pylist([shard])


def _load_indexes(
    firsts: dict[int, int], id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, InvertedIndex]]:
    """Yield the id, ascending passage numbers and inverted index of each stored shard."""
    for batch in batches:
        decoded = unpack_ids(batch["rows"], np.int32), InvertedIndex.from_rows(
            batch, id_type
        )
        for shard, rows, index in zip(batch["shard"].to_pylist(), *decoded):
            yield shard, np.int64(firsts[shard]) + rows, index


def _load_filtered_indexes(
    firsts: dict[int, int],
    id_type: np.dtype,
    bitmap: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, InvertedIndex]]:
    """Like `_load_indexes`, but keep only the passages whose bits are set in `bitmap`."""
    is_selected = np.unpackbits(bitmap).view(bool)
    for shard, numbers, index in _load_indexes(firsts, id_type, batches):
        if len(selected := np.flatnonzero(is_selected[numbers])):
            yield shard, numbers[selected], index.only(selected)


def _compact_shards(
    firsts: dict[int, int], request: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, numbers, index in _load_filtered_indexes(
        firsts, *request.value, batches
    ):
        rows = (numbers - firsts[shard]).astype(np.int32).tobytes()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "rows": rows, **index.to_row()}]
        )


def _merge_similar_shards(shards: Iterator[_Numbered]) -> Iterator[_Numbered]:
    """Merge shards with similar vocabularies, using bounded memory.

    Every index adds a setup and ranking cost per query, no matter how few passages it has.
    """

    def total_size(group: list[_Numbered]) -> int:
        return sum(index.size for _, index in group)

    def merge_group(group: list[_Numbered]) -> _Numbered:
        if len(group) == 1:
            return group[0]
        numbers, indexes = zip(*group)
        return np.concatenate(numbers), InvertedIndex.joined(indexes)

    groups: list[list[_Numbered]] = []
    for numbers, index in shards:
        candidates = [
            group for group in groups if total_size(group) + index.size <= _MOST_JOINED
        ]
        similarities = [group[0][1].profile @ index.profile for group in candidates]
        if max(similarities, default=0) > _MERGE_COSINE_THRESHOLD:
            candidates[np.argmax(similarities)].append((numbers, index))
        else:
            groups.append([(numbers, index)])
        groups.sort(key=total_size)
        while groups and (
            total_size(groups[-1]) > _MOST_JOINED
            or sum(map(total_size, groups)) > _MAX_BUFFER_SIZE
            or len(groups) > _MAX_MERGE_GROUPS
        ):
            yield merge_group(groups.pop())
    while groups:
        yield merge_group(groups.pop())


def _kth_best_score(scores: np.ndarray, depth: int) -> np.ndarray:
    """Return each row's `depth`-th highest score, or zero if there are too few columns."""
    if scores.shape[1] < depth:
        return np.zeros(len(scores), np.float32)
    return np.partition(scores, -depth, axis=1)[:, -depth]


def _block_maxima(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the maxima of up to `count` disjoint column sets, which are cheaper to rank."""
    block_size = max(1, scores.shape[1] // count)
    return (
        scores[:, : block_size * count].reshape(len(scores), block_size, -1).max(axis=1)
    )


def _build_seed_queries(
    firsts: dict[int, int],
    request: Broadcast,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's terms and a threshold met by `depth` available passages in its shard."""
    seeds, id_type, bitmap = request.value
    is_available = np.unpackbits(bitmap).view(bool)
    for _, numbers, index in _load_indexes(firsts, id_type, batches):
        if len(seed_rows := np.flatnonzero(np.isin(numbers, seeds))):
            seed_terms = index.only(seed_rows).terms_of
            candidates = index.heaviest(
                is_available[numbers], _CANDIDATES_PER_HIT * depth
            )
            thresholds = np.zeros(len(seed_rows), np.float32)
            for rows, _, scores in index.score_blocks(
                PreparedQueries(seed_terms), candidates, thresholds
            ):
                thresholds[rows] = _kth_best_score(scores, depth) / ROUNDING_MARGIN
            terms = pa.array([terms.tobytes() for terms in seed_terms])
            yield pa.record_batch(
                [numbers[seed_rows], terms, thresholds], ["number", "terms", "floor"]
            )


def _search_shards(
    firsts: dict[int, int],
    request: Broadcast,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards for each query's top hits that meet its score threshold."""
    seeds, query_table, id_type, bitmap = request.value
    # Query order affects score rounding, so it must not depend on partitioning.
    query_table = query_table.take(pc.index_in(seeds, query_table["number"]))
    queries = PreparedQueries(unpack_ids(query_table["terms"], id_type))
    top_hits = np.full((len(query_table), depth), _NO_HIT)
    seed_thresholds = query_table["floor"].to_numpy()
    shards = (
        shard[1:] for shard in _load_filtered_indexes(firsts, id_type, bitmap, batches)
    )
    for numbers, index in _merge_similar_shards(shards):
        # Non-negative floats sort like their bit patterns. Ties go to the lower passage number.
        min_score_bits = (
            (top_hits[:, 0] - (_MAX_PASSAGE_NUMBER - numbers.min())) >> 32
        ) + 1
        thresholds = np.maximum(
            min_score_bits.astype(np.int32), seed_thresholds.view(np.int32)
        ).view(np.float32)
        _search_index(top_hits, queries, thresholds, numbers, index)
    pa.default_memory_pool().release_unused()
    is_hit = top_hits != _NO_HIT
    packed_hits = unflatten_binary(
        top_hits[is_hit], np.append(0, np.cumsum(is_hit.sum(axis=1)))
    )
    yield pa.record_batch([seeds, packed_hits], ["query", "hits"])


def _search_index(
    top_hits: np.ndarray,
    queries: PreparedQueries,
    thresholds: np.ndarray,
    numbers: np.ndarray,
    index: InvertedIndex,
) -> None:
    """Merge an index's hits into `top_hits`, in row batches small enough for the CPU cache."""
    for rows, passages, scores in index.score_blocks(
        queries, np.ones(len(numbers), bool), thresholds
    ):
        scored_numbers = numbers.take(passages)
        step = max(1, _RANKING_BATCH_SIZE // len(passages))
        for start in range(0, len(rows), step):
            batch_rows = rows[start : start + step]
            _update_top_k(
                top_hits,
                batch_rows,
                scored_numbers,
                scores[start : start + step],
                thresholds[batch_rows],
            )


def _update_top_k(
    top_hits: np.ndarray,
    rows: np.ndarray,
    numbers: np.ndarray,
    scores: np.ndarray,
    thresholds: np.ndarray,
) -> None:
    """Merge scores that meet their thresholds into `top_hits[rows]`, with the worst hit first."""
    depth = top_hits.shape[1]
    if len(numbers) > _BLOCK_MAXIMA_PER_HIT * depth:
        thresholds = np.maximum(
            thresholds,
            _kth_best_score(
                _block_maxima(scores, _BLOCK_MAXIMA_PER_HIT * depth), depth
            ),
        )
    flat_indices = np.flatnonzero(scores >= thresholds[:, None])
    if not len(flat_indices):
        return
    query_rows = flat_indices // len(numbers)
    bounds = run_bounds(query_rows)
    rows = rows[query_rows[bounds[:-1]]]
    counts = np.diff(bounds)
    hits = np.full((len(rows), depth + counts.max()), _NO_HIT)
    hits[:, -depth:] = top_hits[rows]
    score_bits = scores.view(np.int32).take(flat_indices).astype(np.int64)
    complements = _MAX_PASSAGE_NUMBER - numbers.take(
        flat_indices - query_rows * len(numbers)
    )
    hits.put(
        ragged_range(np.arange(len(rows)) * hits.shape[1], counts),
        score_bits << 32 | complements,
    )
    hits.partition(-depth, axis=1)
    top_hits[rows] = hits[:, -depth:]


def _merge_hits(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial results into each query's top passage numbers, best first, dropping scores."""

    def merge_top_k(hit_lists: list[np.ndarray]) -> np.ndarray:
        hits = np.concatenate(hit_lists)
        return np.sort(
            np.partition(hits, -depth)[-depth:] if len(hits) > depth else hits
        )

    hits_by_query: dict[int, list[np.ndarray]] = defaultdict(list)
    for batch in batches:
        for query, hits in zip(
            batch["query"].to_pylist(), unpack_ids(batch["hits"], np.int64)
        ):
            hits_by_query[query].append(hits)
            if len(hits_by_query[query]) > _HIT_LISTS_PER_MERGE:
                hits_by_query[query] = [merge_top_k(hits_by_query[query])]
    if hits_by_query:
        numbers = [
            (~merge_top_k(hit_lists)[::-1]).astype(np.uint32).tobytes()
            for hit_lists in hits_by_query.values()
        ]
        yield pa.record_batch({"query": [*hits_by_query], "numbers": numbers})


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect `df` in small Arrow batches, since each batch is copied several times in transit."""
    with session_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return collected(df)


@contextmanager
def _broadcast(context: SparkContext, value: tuple) -> Iterator[Broadcast]:
    broadcast = context.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


class ShardedIndex:
    """A distributed index over passages sorted by `pool`. Only their `lengths` are collected.

    A pool is a small group of shards whose passages are resharded by vocabulary similarity.
    """

    def __init__(
        self, passages: DataFrame, id_type: np.dtype, corpus: CorpusStatistics
    ) -> None:
        self._id_type = id_type
        build_indexes = partial(_build_shard_indexes, id_type, corpus)
        self._shards = checkpoint_and_clean_shuffle(
            passages.mapInArrow(build_indexes, _SHARDS_SCHEMA)
        )
        sizes = self._shards.select("shard", "lengths").toArrow().sort_by("shard")
        lengths = unpack_ids(sizes["lengths"], np.int32) if len(sizes) else []
        offsets = np.cumsum([0, *map(len, lengths)])
        self._firsts = pa.table({"shard": sizes["shard"], "first": offsets[:-1]})
        self._first_of = dict(zip(sizes["shard"].to_pylist(), offsets.tolist()))
        self.lengths = np.concatenate([np.empty(0, np.int32), *lengths])
        self._read_all()

    def numbers(self) -> DataFrame:
        """Return the mapping from each passage's `key` to its global `number`."""
        offsets_df = self._shards.sparkSession.createDataFrame(self._firsts).hint(
            "broadcast"
        )
        keys_df = self._shards.selectExpr("shard", "posexplode(keys) AS (row, key)")
        return keys_df.join(offsets_df, "shard").selectExpr(
            "first + row AS number", "key"
        )

    def neighbours(
        self, seeds: np.ndarray, is_available: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Query with each seed's full terms; return its top `depth` available passages, ranked."""
        shards_df = self._postings_of(seeds, is_available)
        context = shards_df.sparkSession.sparkContext
        bitmap = np.packbits(is_available)
        with _broadcast(context, (seeds, self._id_type, bitmap)) as request:
            build_queries = partial(_build_seed_queries, self._first_of, request, depth)
            query_table = _collect_as_arrow(
                shards_df.mapInArrow(build_queries, _QUERIES_SCHEMA)
            )
        with _broadcast(
            context, (seeds, query_table, self._id_type, bitmap)
        ) as request:
            top_hits = _collect_as_arrow(
                shards_df.mapInArrow(
                    partial(_search_shards, self._first_of, request, depth),
                    _HITS_SCHEMA,
                )
                .repartitionById(context.defaultParallelism, F.hash("query"))
                .mapInArrow(partial(_merge_hits, depth), _NEIGHBOURS_SCHEMA)
            )
        # Use zero-copy views of the collected chunks so the hits are held in memory only once.
        numbers = (
            row
            for chunk in top_hits["numbers"].chunks
            for row in unpack_ids(chunk, np.uint32)
        )
        neighbours_by_seed = dict(
            zip(top_hits["query"].to_pylist(), numbers, strict=True)
        )
        return [neighbours_by_seed[seed] for seed in seeds.tolist()]

    def _read_all(self) -> None:
        self._postings = self._shards.drop("keys", "lengths")
        self._is_read = np.ones(len(self.lengths), bool)

    def _postings_of(self, seeds: np.ndarray, is_available: np.ndarray) -> DataFrame:
        """Return postings covering the seeds and available passages, compacted if mostly unused."""
        is_needed = is_available.copy()
        is_needed[seeds] = True
        if (is_needed & ~self._is_read).any():
            self._read_all()
        needed_tokens = self.lengths.sum(where=is_needed)
        scanned_tokens = self.lengths.sum(where=self._is_read)
        if (
            scanned_tokens > _PARTITION_TOKENS
            and needed_tokens < _REQUIRED_FRACTION * scanned_tokens
        ):
            context = self._postings.sparkSession.sparkContext
            with _broadcast(
                context, (self._id_type, np.packbits(is_needed))
            ) as request:
                compact = partial(_compact_shards, self._first_of, request)
                compacted_df = self._postings.mapInArrow(compact, _POSTINGS_SCHEMA)
                self._postings = checkpoint_and_clean_shuffle(
                    compacted_df.coalesce(1 + int(needed_tokens) // _PARTITION_TOKENS)
                )
            self._is_read = is_needed
        return self._postings
