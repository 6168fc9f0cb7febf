"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table projects a vector onto blocks of eight random directions, adds a random shift and
decodes each block to the nearest point of E8, whose Voronoi cells are the most spherical known in
eight dimensions. The vector is stored in that cell and probes the cells across its nearest facets.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to its neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# From coarse to fine: blocks per table, and cell width as a multiple of the distance threshold.
_RESOLUTIONS = ((1, 6.7), (1, 5.3), (2, 8.0), (2, 6.7), (2, 5.3), (3, 6.7), (3, 5.3))
_TARGET_RANDOM_COLLISIONS = 512
_NUM_TRIALS = 4000
_ROW_BATCH_SIZE = 2048


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    max_error_index = np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_odd * (np.arange(8) == max_error_index) * np.where(
        error < 0, -1, 1
    )


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point along the last axis.

    E8 consists of the integer points with an even sum, plus those points shifted by 0.5.
    """
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_error, half_integer_error = (
        ((points - candidate) ** 2).sum(-1, keepdims=True)
        for candidate in (integer, half_integer)
    )
    return np.where(integer_error <= half_integer_error, integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """A family of LSH tables, fully determined by its parameters."""

    tables: int
    blocks: int
    cell_width: float
    probes: int = 2
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe. Probe 0 is the vector's own cell."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        shifts = rng.uniform(0, 2, shape)
        directions = (
            rng.normal(size=(unit_vectors.shape[1], math.prod(shape))) / self.cell_width
        )
        chunks = np.array_split(
            unit_vectors, len(unit_vectors) * self.tables // _ROW_BATCH_SIZE + 1
        )
        projections = (
            (chunk @ directions).reshape(-1, *shape) + shifts for chunk in chunks
        )
        return np.concatenate([self._keys(points) for points in projections])

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Compute the keys of each point's own cell and the cells it probes.

        Keys are linear in the cell coordinates, so moving to a neighbour adds a constant offset.
        """
        rng, (num_rows, num_tables) = (
            np.random.default_rng(self.seed + 1),
            points.shape[:2],
        )
        coefficients = rng.integers(1 << 62, size=points.shape[1:])
        centres = nearest_lattice_point(points)
        base_keys = ((2 * centres).astype(np.int64) * coefficients).sum(axis=(2, 3))
        base_keys += rng.integers(1 << 62, size=num_tables)

        key_offsets = (coefficients @ (2 * ROOTS.T).astype(np.int64)).reshape(
            num_tables, -1
        )
        probe_scores = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
            num_rows, *key_offsets.shape
        )
        keys = [base_keys]
        for _ in range(self.probes):
            nearest_facet = probe_scores.argmax(axis=2)
            keys.append(base_keys + key_offsets[np.arange(num_tables), nearest_facet])
            np.put_along_axis(probe_scores, nearest_facet[..., None], -np.inf, axis=2)
        return np.stack(keys, axis=2)

    def meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability at this cosine similarity by simulation."""
        rng = np.random.default_rng(self.seed)
        shape = (_NUM_TRIALS, 1, self.blocks, 8)
        first, noise, shifts = *rng.normal(size=(2, *shape)), rng.uniform(0, 2, shape)
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        a, b = (
            self._keys(points / self.cell_width + shifts)[:, 0]
            for points in (first, second)
        )
        return float((probes_stored_bucket(a, b) | probes_stored_bucket(b, a)).mean())

    def chance_rate(self) -> float:
        """Approximate the per-table collision probability of two unrelated vectors."""
        per_block = (self.cell_width**2 / (4 * math.pi + self.cell_width**2)) ** 4
        return (1 + 2 * self.probes) * per_block**self.blocks


def probes_stored_bucket(probe_keys: np.ndarray, stored_keys: np.ndarray) -> np.ndarray:
    """Return whether the first vector of each pair probes the second's own cell in one table."""
    return (probe_keys == stored_keys[:, :1]).any(axis=1)


def plan_lsh_tables(num_vectors: int, min_cosine: float, recall: float) -> LatticeHash:
    """Choose LSH parameters that reach `recall` at `min_cosine`, and higher recall above it.

    Cells are sized so that a vector has only a few hundred random collisions per table.
    Larger inputs therefore need more tables for the same recall.
    """
    distance = math.sqrt(2 - 2 * min(min_cosine, 0.9999))
    for blocks, width in _RESOLUTIONS:
        family = LatticeHash(1, blocks, width * distance)
        if num_vectors * family.chance_rate() <= _TARGET_RANDOM_COLLISIONS:
            break
    miss_rate = 1 - family.meeting_rate(min(min_cosine, 0.9999))
    return replace(family, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate)))
