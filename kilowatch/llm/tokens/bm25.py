"""A single shard of a BM25 inverted index over tokenized passages."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kilowatch.llm.common.arrays import flatten_binary, run_bounds, slice_by_size

_BM25_K1 = 1.2
_BM25_B = 0.75
# A term is common if it occurs on both sides of this fraction of all query-passage pairs.
_COMMON_PAIR_SHARE = 0.001
# Fixed cost of fetching a posting list for a query, measured in query-passage pairs.
_PAIRS_PER_LIST = 4
# A term is typical of a shard if it occurs in at least this fraction of its passages.
_TYPICAL_SHARE = 0.05
# Each matrix multiplication reads all dense weights, regardless of the number of queries.
_SCORE_BATCH_SIZE = 6 << 20
_QUERY_BATCH_SIZE = 512
_LIST_ENTRY_BATCH_SIZE = 1 << 15
_QUERY_SAMPLE_SIZE = 256
_TERM_BATCH_SIZE = 1 << 15
_PROFILE_SIZE = 1 << 13
# Fixed memory overhead per passage, measured in postings.
_PASSAGE_SIZE = 32
_POSTING_DTYPE = np.dtype([("holder", np.int32), ("weight", np.float32)])
# Summing the same weights in a different order changes the result by less than this factor.
ROUNDING_MARGIN = np.float32(1.001)


class CorpusStatistics(NamedTuple):
    """Corpus-wide counts that make scores comparable across shards."""

    passages_with_term: np.ndarray
    passages: int
    tokens: int

    def inverse_frequencies(self) -> np.ndarray:
        """Return the non-negative inverse document frequency (IDF) of each term."""
        doc_freqs = self.passages_with_term
        return np.log1p((self.passages - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )


def unpack_ids(
    column: pa.Array | pa.ChunkedArray, id_type: np.dtype
) -> list[np.ndarray]:
    """Unpack each value of a binary column into an array of `id_type`."""
    data, offsets = flatten_binary(column)
    ids = data.view(id_type)
    bounds = (offsets // np.dtype(id_type).itemsize).tolist()
    return [ids[start:stop] for start, stop in pairwise(bounds)]


def term_counts(
    passages: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of term id, passage index and term frequency for a small batch."""
    ids = np.concatenate(passages)
    bits, key_type = (16, np.uint32) if ids.itemsize <= 2 else (32, np.uint64)
    prefixes = np.repeat(
        np.arange(len(passages), dtype=key_type) << bits, [*map(len, passages)]
    )
    keys = prefixes | ids.astype(key_type)
    keys.sort()
    bounds = run_bounds(keys)
    unique_keys = keys.take(bounds[:-1])
    return (
        unique_keys.astype(ids.dtype),
        (unique_keys >> bits).astype(np.intp),
        np.diff(bounds),
    )


class _RaggedArray:
    """Variable-length rows stored in one contiguous buffer."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self._type = values.dtype
        offsets = np.append(0, np.cumsum(sizes)) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        self._runs = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def take(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated values of the given rows."""
        return flatten_binary(self._runs.take(rows))[0].view(self._type)


class PreparedQueries:
    """A batch of non-empty queries of distinct terms, prepared once for reuse across shards."""

    def __init__(self, queries: Sequence[np.ndarray]) -> None:
        self._terms = np.concatenate(queries)
        self.sizes = np.array([*map(len, queries)])
        self._runs = _RaggedArray(self._terms, self.sizes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-term `values` for each query. Out-of-range terms use the last value."""
        sums = np.empty(len(self.sizes), values.dtype)
        for rows, span in _batch_segments(self.sizes):
            sums[rows] = _segment_sums(
                values.take(self._terms[span], mode="clip"), self.sizes[rows]
            )
        return sums

    def terms(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated terms of the given queries."""
        return self._runs.take(rows)


class InvertedIndex:
    """Maps each term to the shard's passages that contain it and its BM25 weight in each.

    Postings for common terms use a dense vector with one weight per passage, which is much faster
    to sum than a posting list. This makes it practical to use a whole passage as a query.
    """

    def __init__(
        self, passages: Sequence[np.ndarray], corpus: CorpusStatistics
    ) -> None:
        lengths = np.array([*map(len, passages)])
        idf = corpus.inverse_frequencies()
        relative_length = lengths * (corpus.passages / corpus.tokens)
        length_norm = _BM25_K1 * (1 + _BM25_B * (relative_length - 1))
        parts = []
        for batch in slice_by_size(lengths, _TERM_BATCH_SIZE):
            terms, passage_indices, tf = term_counts(passages[batch])
            saturated_tf = (
                tf * (_BM25_K1 + 1) / (tf + length_norm[batch].take(passage_indices))
            )
            weights = (idf.take(terms) * saturated_tf).astype(np.float32)
            sizes = np.diff(
                passage_indices.searchsorted(np.arange(batch.stop - batch.start + 1))
            )
            parts.append((sizes, terms, weights))
        self._sizes, self._terms, self._weights = map(np.concatenate, zip(*parts))

    @classmethod
    def _of(
        cls, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> "InvertedIndex":
        index = cls.__new__(cls)
        index._sizes, index._terms, index._weights = sizes, terms, weights
        return index

    def to_row(self) -> dict[str, bytes]:
        """Serialize the postings for storage between searches."""
        arrays = {"sizes": self._sizes, "terms": self._terms, "weights": self._weights}
        return {name: array.tobytes() for name, array in arrays.items()}

    @classmethod
    def from_rows(
        cls, rows: pa.RecordBatch, id_type: np.dtype
    ) -> Iterator["InvertedIndex"]:
        """Deserialize each row written by `to_row` into an index backed by zero-copy views."""
        dtypes = {"sizes": np.int64, "terms": id_type, "weights": np.float32}
        for arrays in zip(
            *(unpack_ids(rows[name], dtype) for name, dtype in dtypes.items())
        ):
            yield cls._of(*arrays)

    @classmethod
    def joined(cls, indexes: Sequence["InvertedIndex"]) -> "InvertedIndex":
        """Concatenate several indexes, preserving passage order."""
        parts = [(index._sizes, index._terms, index._weights) for index in indexes]
        return cls._of(*map(np.concatenate, zip(*parts)))

    def only(self, passages: np.ndarray) -> "InvertedIndex":
        """Return an index of the selected passages, in the given order."""
        subset = (
            _RaggedArray(array, self._sizes).take(passages)
            for array in (self._terms, self._weights)
        )
        return self._of(self._sizes[passages], *subset)

    @property
    def size(self) -> int:
        """Estimated memory needed for a search, measured in postings."""
        return len(self._terms) + _PASSAGE_SIZE * len(self._sizes)

    @cached_property
    def profile(self) -> np.ndarray:
        """L2-normalized hashed term counts, for comparing vocabularies by cosine similarity."""
        sample = self._terms[:: 1 + len(self._terms) // _TERM_BATCH_SIZE]
        counts = np.bincount(sample % _PROFILE_SIZE, minlength=_PROFILE_SIZE)
        return counts / np.linalg.norm(counts)

    @cached_property
    def terms_of(self) -> list[np.ndarray]:
        """The distinct terms of each passage."""
        bounds = [0, *np.cumsum(self._sizes).tolist()]
        return [self._terms[start:stop] for start, stop in pairwise(bounds)]

    def heaviest(self, mask: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of the top `count` passages in `mask` by total weight."""
        totals = np.where(mask, _segment_sums(self._weights, self._sizes), -1)
        return mask & (np.argsort(np.argsort(-totals)) < count)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every passage for a query of distinct terms."""
        mask = np.ones(len(self._sizes), bool)
        ((_, passages, scores),) = self.score_blocks(
            PreparedQueries([query]), mask, np.zeros(1)
        )
        return scores[0, np.argsort(passages)]

    def score_blocks(
        self, queries: PreparedQueries, mask: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, passage indices, score matrix) blocks for the passages in `mask`.

        Each query appears in at most one block, as one row of scores. A query-passage pair is
        pruned only if an upper bound on its score is below the query's threshold. The score buffer
        is reused, so each block overwrites the previous one.
        """
        # A passage's total weight is an upper bound on its score, so sort by it, descending.
        totals = _segment_sums(self._weights, self._sizes)
        thresholds = thresholds / ROUNDING_MARGIN
        passages = np.flatnonzero(mask & (totals >= thresholds.min()))
        if not len(passages):
            return
        passages = passages[np.argsort(-totals[passages], kind="stable")]
        postings = self._postings(passages)
        cutoffs = _find_cutoffs(totals[passages], thresholds)
        if thresholds.any():
            # Any score that typical terms cannot contribute must come from atypical terms.
            max_weights, atypical_totals = postings.bounds()
            residuals = thresholds - queries.totals(max_weights)
            atypical_order = np.argsort(-atypical_totals, kind="stable")
            cutoffs = np.minimum(cutoffs, _find_cutoffs(atypical_totals, residuals))
            atypical_cutoffs = _find_cutoffs(atypical_totals[atypical_order], residuals)
            use_atypical_order = 2 * atypical_cutoffs < cutoffs
            cutoffs[use_atypical_order], atypical_cutoffs[~use_atypical_order] = 0, 0
            if len(candidates := passages[atypical_order[: atypical_cutoffs.max()]]):
                yield from self._postings(candidates).score_blocks(
                    queries, atypical_cutoffs
                )
        if cutoffs.any():
            yield from postings.score_blocks(queries, cutoffs)

    def _postings(self, passages: np.ndarray) -> "_Postings":
        subset = self.only(passages)
        return _Postings(passages, subset._sizes, subset._terms, subset._weights)


class _Postings:
    """The flattened terms and weights of a subset of passages."""

    def __init__(
        self,
        passages: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self._passages = passages
        self._sizes = sizes
        self._terms = terms
        self._weights = weights
        # Document frequency per term. The last entry is a sentinel for out-of-range terms.
        self._held = np.zeros(int(terms.max()) + 2, np.int64)
        np.add.at(self._held, terms, 1)

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each typical term's maximum weight and each passage's total atypical weight."""
        is_typical = self._held >= _TYPICAL_SHARE * len(self._sizes)
        max_weights = np.zeros(len(self._held), np.float32)
        np.maximum.at(max_weights, self._terms, self._weights)
        atypical_totals = np.empty(len(self._sizes), np.float32)
        is_atypical = np.float32(~is_typical)
        for rows, span in _batch_segments(self._sizes):
            weights = self._weights[span] * is_atypical.take(self._terms[span])
            atypical_totals[rows] = _segment_sums(weights, self._sizes[rows])
        return max_weights * is_typical, atypical_totals

    def score_blocks(
        self, queries: PreparedQueries, cutoffs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield score blocks covering at least the first `cutoffs[i]` passages for query `i`."""
        order = np.argsort(-cutoffs, kind="stable")[: np.count_nonzero(cutoffs)]
        count = len(self._sizes)
        sample = order[:: 1 + len(order) // _QUERY_SAMPLE_SIZE]
        pair_shares = np.repeat(
            cutoffs[sample] / cutoffs[sample].sum(), queries.sizes[sample]
        )
        query_terms = queries.terms(sample)
        num_terms = len(self._held)
        query_freqs = np.bincount(query_terms, pair_shares, num_terms)[:num_terms]
        fetches = np.bincount(query_terms, minlength=num_terms)[:num_terms] * (
            count / cutoffs[sample].sum()
        )
        fetches *= np.minimum(1, self._held * cutoffs[sample].mean() / count)
        is_common = (
            self._held * query_freqs + _PAIRS_PER_LIST * fetches
            > _COMMON_PAIR_SHARE * count
        )

        # All uncommon terms map to column 0, which has zero weight.
        term_to_column = np.cumsum(is_common) * is_common
        width = is_common.sum() + 1
        dense = np.zeros((count, width), np.float32)
        sparse_indices = []
        for rows, span in _batch_segments(self._sizes):
            columns = term_to_column.take(self._terms[span])
            _fill_matrix(dense[rows], self._sizes[rows], columns, self._weights[span])
            sparse_indices.append(span.start + np.flatnonzero(columns == 0))
        dense[:, 0], sparse_indices = 0, np.concatenate(sparse_indices)

        # A stable sort of narrow integers takes linear time (radix sort).
        postings = np.empty(len(sparse_indices), _POSTING_DTYPE)
        terms = self._terms.take(sparse_indices)
        postings["holder"], postings["weight"] = (
            _segment_indices(sparse_indices, self._sizes),
            self._weights[sparse_indices],
        )
        term_order = np.argsort(terms, kind="stable")
        posting_lists = _Lists(terms.take(term_order), postings.take(term_order), count)

        batch_size = np.clip(
            _SCORE_BATCH_SIZE // max(cutoffs.max(), width), 1, _QUERY_BATCH_SIZE
        )
        score_buffer = np.empty(min(batch_size, len(order)) * cutoffs.max(), np.float32)
        for rows in np.split(order, range(batch_size, len(order), batch_size)):
            query_terms = queries.terms(rows)
            sizes = queries.sizes[rows]
            cutoff = cutoffs[rows[0]]
            scores = score_buffer[: len(rows) * cutoff].reshape(-1, cutoff)
            query_matrix = np.zeros((len(rows), width), np.uint8)
            _fill_matrix(
                query_matrix, sizes, term_to_column.take(query_terms, mode="clip"), 1
            )
            np.matmul(query_matrix.astype(np.float32), dense[:cutoff].T, out=scores)
            posting_lists = posting_lists.first(cutoff)
            posting_lists.add_to(scores, query_terms, sizes)
            yield rows, self._passages[:cutoff], scores


class _Lists:
    """Posting lists for the uncommon terms of `count` passages, sorted by term."""

    def __init__(self, terms: np.ndarray, postings: np.ndarray, count: int) -> None:
        self._terms = terms
        self._postings = postings
        self._count = count
        bounds = run_bounds(terms)
        # List 0 is empty. Terms without postings map to it, out-of-range ones via the last entry.
        self._lengths = np.diff(bounds, prepend=0)
        self._list_of = np.zeros(int(terms.max(initial=0)) + 2, np.int32)
        self._list_of[terms.take(bounds[:-1])] = np.arange(1, len(bounds))
        self._lists = _RaggedArray(postings, self._lengths)

    def first(self, count: int) -> "_Lists":
        """Return the posting lists restricted to the first `count` passages."""
        if count == self._count:
            return self
        indices = np.flatnonzero(self._postings["holder"] < count)
        return _Lists(self._terms.take(indices), self._postings.take(indices), count)

    def add_to(
        self, scores: np.ndarray, query_terms: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Add the weights of each query's terms to its row of `scores`, in place."""
        list_ids = self._list_of.take(query_terms, mode="clip")
        matches = np.flatnonzero(list_ids > 0)
        list_ids = list_ids.take(matches)
        row_starts = _segment_indices(matches, sizes) * self._count
        lengths = self._lengths.take(list_ids)
        for batch in slice_by_size(lengths, _LIST_ENTRY_BATCH_SIZE):
            postings = self._lists.take(list_ids[batch])
            flat_indices = np.repeat(row_starts[batch], lengths[batch])
            flat_indices += postings["holder"]
            # Use the built-in dtype: one pickled with the task would make `add.at` much slower.
            np.add.at(
                scores.reshape(-1), flat_indices, postings["weight"].view(np.float32)
            )


def _batch_segments(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield (segment slice, value slice) batches small enough to fit in the CPU cache."""
    bounds = np.append(0, np.cumsum(sizes))
    for rows in slice_by_size(sizes, _TERM_BATCH_SIZE):
        yield rows, slice(bounds[rows.start], bounds[rows.stop])


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def _segment_indices(positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position. Positions must be ascending."""
    counts = np.diff(np.searchsorted(positions, np.cumsum(sizes)), prepend=0)
    return np.repeat(np.arange(len(sizes)), counts)


def _find_cutoffs(bounds: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each threshold, return the first index from which all bounds are below it."""
    return np.searchsorted(
        -np.maximum.accumulate(bounds[::-1])[::-1], -thresholds, side="right"
    )


def _fill_matrix(
    matrix: np.ndarray, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray | int
) -> None:
    """Scatter `values` into `matrix`, given the entry count per row and each entry's column."""
    flat_indices = np.repeat(np.arange(0, matrix.size, matrix.shape[1]), sizes)
    flat_indices += columns
    matrix.reshape(-1)[flat_indices] = values
