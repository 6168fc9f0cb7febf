"""Link items that collide in hash buckets, without writing out the candidate pairs.

An entry is either stored in its bucket or only probes it, and two entries are compared if at least
one is stored. A skewed bucket is split into slices, and each pair of slices forms a tile that can
be processed independently. Each task emits one row per linked item: its link count and one edge of
a spanning forest.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.common.arrays import (
    group_bounds,
    ragged_range,
    slice_by_size,
    rebatch_by_group,
)
from kilowatch.llm.common.components import connected_components, merge_labels
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.session import get_shuffle_partitions
from kilowatch.storage.scratch import checkpoint_and_clean_shuffle

SLICE_ROWS = 1024
# Tables that grow with the corpus are broadcast only up to this measured size.
SMALL_TABLE_BYTES = 4 << 20

_TILE_KEYS = ("bucket", "low_slice", "high_slice")
_PAIR_BATCH_SIZE = 1 << 18

# Takes a table of entries and candidate pairs of row indices; returns a mask of the linked pairs.
Verifier = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def _assign_tiles(entries: DataFrame, slice_rows: int) -> DataFrame:
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias(KEY_ROWS))
        .filter(F.col(KEY_ROWS) > slice_rows)
        .withColumn("slices", F.ceil(F.col(KEY_ROWS) / slice_rows))
    )
    return (
        Lookup(skewed_buckets, ["bucket"])
        .join_to(entries)
        .fillna({"slices": 1})
        .withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
        .withColumn("other", F.expr("explode(sequence(0L, slices - 1))"))
        .withColumn("low_slice", F.least("slice", "other"))
        .withColumn("high_slice", F.greatest("slice", "other"))
        .drop("slices", "other")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _candidates(entries: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of row indices, once per bucket, with a stored entry on the left."""
    node, stored, slice_id = (
        entries[name].to_numpy() for name in ("node", "stored", "slice")
    )
    on_diagonal = entries["low_slice"].to_numpy() == entries["high_slice"].to_numpy()
    bounds = group_bounds(entries, _TILE_KEYS)
    stored_rows = np.flatnonzero(stored)
    tiles = np.searchsorted(bounds, stored_rows, side="right") - 1
    starts = bounds[tiles]
    sizes = np.diff(bounds)[tiles]
    for chunk in slice_by_size(sizes, _PAIR_BATCH_SIZE):
        left = np.repeat(stored_rows[chunk], sizes[chunk])
        right = ragged_range(starts[chunk], sizes[chunk])
        in_tile = on_diagonal[left] | (slice_id[left] != slice_id[right])
        is_candidate = in_tile & (~stored[right] | (node[left] < node[right]))
        if is_candidate.any():
            yield left[is_candidate], right[is_candidate]


def _link_candidate_pairs(
    verify: Verifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in rebatch_by_group(batches, _TILE_KEYS):
        node = entries["node"].to_numpy()
        copies = entries["copies"].to_numpy()
        root = np.arange(len(node))
        link_counts = np.zeros(len(node), np.int64)
        for left, right in _candidates(entries):
            is_match = verify(entries, left, right)
            left, right = left[is_match], right[is_match]
            root = merge_labels(root, left, right)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
        linked = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {"a": node[linked], "b": node[root[linked]], "links": link_counts[linked]}
        )


def group_linked_items(
    items: DataFrame,
    passes: Iterable[DataFrame],
    verify: Verifier,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the items with an exact duplicate or a link, adding `n_links` and `component_id`.

    Each item has a unique `node` and represents `copies` identical rows, whose minimum id is
    `first_id`. Each DataFrame in `passes` holds the entries for a subset of buckets, and only one
    is on disk at a time. An entry has `bucket`, `stored`, its item's `node` and `copies`, and any
    columns `verify` reads.

    `component_id` is the minimum id in the connected component. `n_links` counts a row's exact
    duplicates, plus each linked row once per bucket in which `verify` accepts the pair.
    """
    link_pairs = partial(_link_candidate_pairs, verify)
    schema = "a bigint, b bigint, links bigint"
    forests = (
        checkpoint_and_clean_shuffle(
            _assign_tiles(entries, slice_rows).mapInArrow(link_pairs, schema)
        )
        for entries in passes
    )
    forest = reduce(DataFrame.union, forests).coalesce(get_shuffle_partitions(items))
    link_counts = forest.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    members = checkpoint_and_clean_shuffle(
        items.join(
            link_counts.join(connected_components(forest), "node"), "node", "left"
        )
        .withColumn("n_links", F.expr("copies - 1 + coalesce(links, 0)"))
        .withColumn("component", F.coalesce("component", "node"))
        .filter("n_links > 0")
    )
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias(KEY_ROWS)
    )
    with_component_ids = Lookup(components, ["component"], SMALL_TABLE_BYTES).join_to(
        members
    )
    return with_component_ids.drop("component", "links")
