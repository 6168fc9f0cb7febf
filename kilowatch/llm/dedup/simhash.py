"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into `m` segments, with one hash table per segment. Two fingerprints
within Hamming distance `d` differ by at most `d // m` bits in some segment, so probing that small
Hamming ball around each segment finds every match (Norouzi, Punjani and Fleet, 2012). Segments are
32 bits wide, which keeps the buckets sparse up to billions of documents.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.common.buckets import (
    SLICE_ROWS,
    SMALL_TABLE_BYTES,
    group_linked_items,
)
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.session import get_shuffle_partitions
from kilowatch.storage.scratch import checkpoint_and_clean_shuffle

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_NUM_SEGMENTS = 2
_SEGMENT_BITS = 64 // _NUM_SEGMENTS


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned 64-bit SimHash of UTF-8 text: a bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Text with fewer than `shingle_words`
    words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("bigint")
    def hash_texts(texts: pa.Array) -> pa.Array:
        values = (fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    node = hash_texts(F.col("text").cast("binary")).alias("node")
    return checkpoint_and_clean_shuffle(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), node)
    )


def _build_lsh_entries(items: DataFrame, radius: int) -> DataFrame:
    """Build a stored entry per segment, plus probes for the smaller values in its Hamming ball.

    When two segment values differ, the larger probes the smaller, so half of the ball is enough.
    """
    flip_masks = [
        f"{sum(1 << bit for bit in bits)}L"
        for count in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), count)
    ]
    segment_value = f"shiftrightunsigned(node, segment * {_SEGMENT_BITS}) & {(1 << _SEGMENT_BITS) - 1}L"
    return (
        items.selectExpr(
            "node", "copies", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS segment"
        )
        .withColumn(
            "own",
            F.expr(f"shiftleft(bigint(segment), {_SEGMENT_BITS}) | ({segment_value})"),
        )
        .withColumn("flip", F.expr(f"explode(array({', '.join(flip_masks)}))"))
        .filter("(own ^ flip) <= own")
        .selectExpr("own ^ flip AS bucket", "flip = 0 AS stored", "node", "copies")
    )


def _within_hamming_distance(
    distance: int, rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    return np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance


def link_fingerprints(
    rows: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add `component_id` to rows with a `doc_id` and a bigint fingerprint column named `node`."""
    items = checkpoint_and_clean_shuffle(
        rows.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    # Spark has coalesced the small partitions, so repartition before the rows explode about 30x.
    repartitioned = items.repartition(get_shuffle_partitions(items), "node")
    entries = _build_lsh_entries(repartitioned, max_distance // _NUM_SEGMENTS)
    clustered = group_linked_items(
        items, [entries], partial(_within_hamming_distance, max_distance), slice_rows
    )
    components = clustered.select(
        "node", "component_id", F.col("copies").alias(KEY_ROWS)
    )
    joined = Lookup(components, ["node"], SMALL_TABLE_BYTES).join_to(rows)
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its cluster's minimum id).

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. Null
    and empty texts have fingerprint zero and are linked like any other. Rows that share an id are
    fingerprinted independently. A null id is the minimum only if its cluster has no other id.
    """
    clustered = link_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return clustered.select("doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_by_simhash` cluster, with all its columns.

    Ties on id are broken by text hash. If the texts are also identical, an arbitrary row is kept.
    """
    canonical_keys = checkpoint_and_clean_shuffle(
        link_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)
        .filter("doc_id <=> component_id")
        .groupBy("doc_id", "node")
        .agg(F.min("text_hash").alias("text_hash"), F.count("*").alias("rows"))
        .selectExpr("struct(doc_id, text_hash) AS key", "rows > 1 AS is_repeated")
    )
    keyed_docs = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS key", "struct(*) AS row"
    )
    deduplicated = keyed_docs.join(
        canonical_keys.filter("NOT is_repeated").hint("shuffle_hash"),
        "key",
        "left_semi",
    )
    duplicate_keys = canonical_keys.filter("is_repeated")
    if duplicate_keys.count():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
