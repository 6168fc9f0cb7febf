"""A priority queue over merge ranks, with one bucket per rank indexed by a hierarchical bitmap."""

from collections.abc import Iterator
from heapq import heappop, heappush


class RankQueue:
    """A bucket queue that yields positions in ascending order of rank, then position.

    Bit `r` of the bottom level is set while bucket `r` exists. A bit at a higher level is set while
    the 64-bit word below it is nonzero. Finding the lowest rank takes one find-first-set per level:
    three for a vocabulary of up to 262,144 tokens, regardless of queue size.
    """

    def __init__(self, ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._levels = [[0] * ((ranks >> 6) + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) >> 6) + 1))
        self._current = -1

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Safe to call while the queue is being drained."""
        if rank < self._current:
            self._current = -1
        bucket = self._buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self._buckets[rank] = [position]
        for level in self._levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield `(rank, position)` pairs until the queue is empty."""
        while self._buckets:
            self._current = rank = self._lowest_rank()
            bucket = self._buckets[rank]
            while bucket and self._current == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._remove(rank)

    def _lowest_rank(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = (index << 6) + (word & -word).bit_length() - 1
        return index

    def _remove(self, rank: int) -> None:
        del self._buckets[rank]
        for level in self._levels:
            level[rank >> 6] ^= 1 << (rank & 63)
            rank >>= 6
            if level[rank]:
                break
