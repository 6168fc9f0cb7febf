"""Near-duplicate embedding detection using E8 lattice LSH, verified by exact cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.common.buckets import (
    SLICE_ROWS,
    SMALL_TABLE_BYTES,
    group_linked_items,
)
from kilowatch.llm.dedup.lattice import (
    LatticeHash,
    probes_stored_bucket,
    plan_lsh_tables,
)
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.storage.scratch import checkpoint_and_clean_shuffle

MIN_COSINE = 0.93
TARGET_RECALL = 0.999

_ELEMENTS_PER_BATCH = 1 << 18
_IS_COMPARABLE = """coalesce(
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0),
    false)"""
# 128-bit join key for attaching results to all identical rows.
_CONTENT_HASH = "struct(xxhash64(label, embedding) AS a, xxhash64(1, embedding, label) AS b) AS content"


def _unit_vectors_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 unit vectors for each distinct vector dimension."""
    dims = np.asarray(pc.list_value_length(vectors))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = np.array(pc.list_flatten(vectors.take(rows)), np.float64).reshape(
            -1, dim
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_bucket_keys(family: LatticeHash) -> Column:
    """Return the LSH bucket keys of each `embedding` as a flat array, ordered by hash table."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), family.tables * (1 + family.probes)), np.int64)
        for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            keys[rows] = family.cells(unit_vectors).reshape(len(rows), -1)
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    return hash_vectors("embedding")


def _build_lsh_entries(
    items: DataFrame, family: LatticeHash, table_id: int
) -> DataFrame:
    """Build each vector's stored and probe entries for one hash table, with per-label buckets."""
    table_cells = F.slice(
        "cells", table_id * (1 + family.probes) + 1, 1 + family.probes
    )
    return items.select(
        "*", F.posexplode(table_cells).alias("probe", "cell")
    ).selectExpr(
        "xxhash64(label, size(embedding), cell) AS bucket",
        "probe = 0 AS stored",
        f"{table_id} AS table",
        "node",
        "copies",
        "embedding",
    )


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    num_chunks = len(left) * unit_vectors.shape[1] // _ELEMENTS_PER_BATCH + 1
    pairs = zip(np.array_split(left, num_chunks), np.array_split(right, num_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) for a, b in pairs]
    )


def _is_first_collision(
    cells: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    table_ids: np.ndarray,
    a_is_smaller: np.ndarray,
) -> np.ndarray:
    """Return whether each collision, of `b` with `a` in `a`'s cell, is the first for that pair.

    This depends only on the two vectors, so pairs are deduplicated without a shuffle. If both probe
    each other's cell in the same hash table, the collision in the smaller node's cell counts.
    """
    is_first = a_is_smaller | ~probes_stored_bucket(
        cells[a, table_ids], cells[b, table_ids]
    )
    for earlier_table in range(table_ids.max(initial=0)):
        remaining = np.flatnonzero(is_first & (table_ids > earlier_table))
        cells_a = cells[a[remaining], earlier_table]
        cells_b = cells[b[remaining], earlier_table]
        is_first[remaining] = ~(
            probes_stored_bucket(cells_a, cells_b)
            | probes_stored_bucket(cells_b, cells_a)
        )
    return is_first


def _verify_pairs(
    family: LatticeHash,
    min_cosine: float,
    entries: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    node = entries["node"].to_numpy()
    table_ids = entries["table"].to_numpy()
    candidate_rows = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    is_match = np.zeros(len(left), bool)
    for rows, unit_vectors in _unit_vectors_by_dimension(
        entries["embedding"].take(candidate_rows)
    ):
        vector_index = np.full(len(entries), -1)
        vector_index[candidate_rows[rows]] = np.arange(len(rows))
        pairs = np.flatnonzero((vector_index[left] >= 0) & (vector_index[right] >= 0))
        pairs = pairs[
            _cosine_similarities(
                unit_vectors, vector_index[left[pairs]], vector_index[right[pairs]]
            )
            >= min_cosine
        ]
        if len(pairs):
            a, b = left[pairs], right[pairs]
            cells = family.cells(unit_vectors)
            is_match[pairs] = _is_first_collision(
                cells, vector_index[a], vector_index[b], table_ids[a], node[a] < node[b]
            )
    return is_match


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Reads `vec_id`, `embedding` and `label`; other columns are ignored. Rows with the same label are
    linked if their double-precision cosine similarity is at least `min_cosine`. Pairs at the
    threshold are found with probability `recall`, closer pairs with higher probability, and
    identical pairs always. `component_id` is the minimum id in the connected component, and rows
    with that id are marked `kept`.

    A row is never linked if its label is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions are never linked. Exact duplicates are
    linked to each other. A null id is the minimum only if its cluster has no other id.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    label_counts = rows.filter("label IS NOT NULL").groupBy("label").count()
    family = plan_lsh_tables(
        label_counts.agg(F.max("count")).first()[0] or 0, min_cosine, recall
    )
    items = checkpoint_and_clean_shuffle(
        rows.filter(_IS_COMPARABLE)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("cells", _lsh_bucket_keys(family))
    )
    clustered = group_linked_items(
        items.selectExpr("node", "first_id", "copies", _CONTENT_HASH),
        (
            _build_lsh_entries(items, family, table_id)
            for table_id in range(family.tables)
        ),
        partial(_verify_pairs, family, min_cosine),
        slice_rows,
    ).select("content", "n_links", "component_id", F.col("copies").alias(KEY_ROWS))

    valid_rows = rows.filter(_IS_COMPARABLE).selectExpr("vec_id", _CONTENT_HASH)
    invalid_rows = rows.filter(f"NOT {_IS_COMPARABLE}").select("vec_id")
    return (
        Lookup(clustered, ["content"], SMALL_TABLE_BYTES)
        .join_to(valid_rows)
        .unionByName(invalid_rows, allowMissingColumns=True)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "bigint(coalesce(component_id, vec_id)) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
