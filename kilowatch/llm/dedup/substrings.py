"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so it is partitioned by content:

1. Compute an anchor for every window of `min_bytes`. A window whose anchor occurs once is unique.
2. Assign each remaining anchor an owner, one of the chunks that contain it, and shuffle all its
   windows to that owner. This co-locates the copies of a passage, each as one contiguous segment.
3. Build a suffix array in each task over the segments of several owners. Adjacent suffixes with a
   common prefix of `min_bytes` are identical windows, and all but the earliest are duplicates.

Skewed owners are split into parts with a random salt. Only the first occurrences within each part
remain unresolved; these are reprocessed with the full window as the anchor until no owner is
split. Hashes are used only for partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.errors import SettingsError
from kilowatch.functions.expressions import let_sql
from kilowatch.llm.common.arrays import (
    flatten_binary,
    group_bounds,
    run_bounds,
    slice_by_size,
    rebatch_by_group,
)
from kilowatch.llm.common.sql import (
    TEXT_SQL,
    gaps_between,
    nested_let_sql,
    merge_spans,
    struct_sql,
    total,
)
from kilowatch.llm.dedup.anchors import ANCHORS_SCHEMA, WORD_BYTES, anchor_runs
from kilowatch.llm.dedup.suffix_array import adjacent_common_prefixes, suffix_array
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.storage.scratch import scratch_table, checkpoint_and_clean_shuffle

MIN_BYTES = 100
GROUP_BYTES = 1 << 17

_WINDOWS_PER_CHUNK = 4096
_SUFFIX_ARRAY_BYTES = 1 << 18
_GROUP_KEYS = ("owner", "part")
_TEXT_BYTES_SQL = f"binary({TEXT_SQL})"
_TEXT_HASH = f"xxhash64({TEXT_SQL}) AS text_hash"
# `data` is null for confirmed duplicates and populated for segments that are still unresolved.
_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int, data binary"


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window lies in exactly one chunk."""
    chunk_sql = struct_sql(
        start="at", data=f"substring(whole, at + 1, {_WINDOWS_PER_CHUNK + window - 1})"
    )
    starts_sql = f"sequence(0, length(whole) - {window}, {_WINDOWS_PER_CHUNK})"
    chunks_sql = let_sql(
        "whole", _TEXT_BYTES_SQL, f"transform({starts_sql}, at -> {chunk_sql})"
    )
    return (
        docs.filter(F.octet_length("text") >= window)
        .selectExpr("bigint(doc_id) AS doc_id", _TEXT_HASH, "text")
        .selectExpr("doc_id", "text_hash", f"inline({chunks_sql})")
    )


def _find_candidate_ranges(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return each chunk's ranges of candidate duplicate windows, with the owner of each range."""
    find_runs = partial(anchor_runs, window, anchor_bytes)
    all_runs = chunks.select("piece", "data").mapInArrow(find_runs, ANCHORS_SCHEMA)
    contiguous_sql = "{0}.stop <=> {1}.first AND {0}.owner <=> {1}.owner".format
    ranges_sql = nested_let_sql(
        {
            "opening": f"filter(runs, (run, i) -> NOT ({contiguous_sql('get(runs, i - 1)', 'run')}))",
            "closing": f"filter(runs, (run, i) -> NOT ({contiguous_sql('run', 'get(runs, i + 1)')}))",
        },
        "zip_with(opening, closing, (a, z) -> "
        f"{struct_sql(first='a.first', stop='z.stop', owner='a.owner')})",
    )
    with scratch_table(all_runs, "anchors") as runs:
        owners = checkpoint_and_clean_shuffle(
            runs.groupBy("anchor")
            .agg(F.min("piece").alias("owner"), F.sum("occurrences").alias(KEY_ROWS))
            .filter(F.col(KEY_ROWS) > 1)
        )
        return checkpoint_and_clean_shuffle(
            Lookup(owners, ["anchor"], broadcast_bytes=0)
            .join_to(runs.drop("occurrences"))
            .filter("owner IS NOT NULL")
            .groupBy("piece")
            .agg(
                F.sort_array(F.collect_set(F.struct("first", "stop", "owner"))).alias(
                    "runs"
                )
            )
            .selectExpr("piece", f"{ranges_sql} AS ranges")
        )


def _extract_candidate_segments(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Extract text segments whose windows may be duplicated. Identical windows share an `owner`."""
    chunks = chunks.withColumn("piece", F.xxhash64("doc_id", "text_hash", "start"))
    segment_sql = struct_sql(
        owner="r.owner",
        start="start + r.first",
        data=f"substring(data, r.first + 1, r.stop - r.first + {window - 1})",
    )
    return checkpoint_and_clean_shuffle(
        chunks.join(
            _find_candidate_ranges(chunks, window, anchor_bytes).hint("shuffle_hash"),
            "piece",
        )
        .selectExpr(
            "doc_id", "text_hash", f"inline(transform(ranges, r -> {segment_sql}))"
        )
        .withColumn("salt", F.xxhash64(F.monotonically_increasing_id()))
    )


def _partition_segments(segments: DataFrame, group_bytes: int) -> DataFrame:
    """Partition and sort by owner, salting skewed owners into parts of about `group_bytes`."""
    skewed_owners = (
        segments.groupBy("owner")
        .agg(
            F.ceil(F.sum(F.length("data")) / group_bytes).alias("parts"),
            F.count("*").alias(KEY_ROWS),
        )
        .filter("parts > 1")
    )
    return (
        Lookup(skewed_owners, ["owner"])
        .join_to(segments)
        .withColumn("part", F.expr("pmod(salt, coalesce(parts, 1))"))
        .withColumn("is_split", F.col("parts").isNotNull())
        .drop("salt", "parts")
        .repartitionByRange(*_GROUP_KEYS)
        .sortWithinPartitions(*_GROUP_KEYS)
    )


def _find_duplicates_in_segments(
    segments: pa.Table, window: int
) -> Iterator[pa.RecordBatch]:
    """Build one suffix array over the segments and yield duplicate and unresolved byte ranges."""
    segments = segments.sort_by(
        [("doc_id", "ascending"), ("text_hash", "ascending")]
    ).combine_chunks()
    text, offsets = flatten_binary(segments["data"])
    byte_to_row = np.repeat(np.arange(len(segments)), np.diff(offsets))
    offset_delta = segments["start"].to_numpy() - offsets[:-1]
    doc_keys = (
        segments["doc_id"].is_null(),
        segments["doc_id"].fill_null(0),
        segments["text_hash"],
    )
    doc_bounds = run_bounds(*(column.to_numpy() for column in doc_keys))
    doc_rank = np.repeat(doc_bounds[:-1], np.diff(doc_bounds))

    order = suffix_array(text, window)
    order = order[order + window <= offsets[byte_to_row[order] + 1]]
    group_starts = np.flatnonzero(
        adjacent_common_prefixes(text, order, window) < window
    )
    sort_key = ((doc_rank << 32) + offset_delta)[byte_to_row[order]] + order
    min_key = np.repeat(
        np.minimum.reduceat(sort_key, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    first_occurrences = np.minimum.reduceat(
        np.where(sort_key == min_key, order, len(text)), group_starts
    )
    unresolved = first_occurrences[
        segments["is_split"].to_numpy()[byte_to_row[first_occurrences]]
    ]

    for positions, include_data in (
        (order[sort_key > min_key], False),
        (unresolved, True),
    ):
        positions = np.sort(positions)
        runs = run_bounds(positions - np.arange(len(positions)))
        starts, ends = positions[runs[:-1]], positions[runs[1:] - 1] + window
        row_indices = byte_to_row[starts]
        data = [
            text[start:end].tobytes() if include_data else None
            for start, end in zip(starts, ends)
        ]
        yield from pa.table(
            {
                "doc_id": segments["doc_id"].take(row_indices),
                "text_hash": segments["text_hash"].take(row_indices),
                "start": (starts + offset_delta[row_indices]).astype(np.int32),
                "end": (ends + offset_delta[row_indices]).astype(np.int32),
                "data": pa.array(data, pa.binary()),
            }
        ).to_batches()


def _find_duplicates_in_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_group(batches, _GROUP_KEYS):
        bounds = group_bounds(segments, _GROUP_KEYS)
        group_sizes = np.add.reduceat(
            pc.binary_length(segments["data"]).to_numpy(), bounds[:-1]
        )
        for group_slice in slice_by_size(group_sizes, _SUFFIX_ARRAY_BYTES):
            yield from _find_duplicates_in_segments(
                segments[bounds[group_slice.start] : bounds[group_slice.stop]], window
            )


def _find_duplicate_ranges(
    docs: DataFrame, window: int, group_bytes: int
) -> Iterator[DataFrame]:
    """Yield the byte ranges that duplicate earlier text, one DataFrame per iteration."""
    chunks = _split_into_chunks(docs, window)
    anchor_bytes = max(WORD_BYTES, 2 * window // 5)
    # At this group size, each iteration at least halves the number of parts of any owner.
    target_group_bytes = 2 * window * _WINDOWS_PER_CHUNK
    while True:
        groups = _partition_segments(
            _extract_candidate_segments(chunks, window, anchor_bytes), group_bytes
        )
        matches = checkpoint_and_clean_shuffle(
            groups.mapInArrow(
                partial(_find_duplicates_in_groups, window), _MATCHES_SCHEMA
            )
        )
        yield matches.filter("data IS NULL").drop("data")
        chunks = matches.filter("data IS NOT NULL").drop("end")
        anchor_bytes = window
        group_bytes = max(group_bytes, min(4 * group_bytes, target_group_bytes))
        if not chunks.count():
            return


def _with_removed_spans(docs: DataFrame, min_bytes: int, group_bytes: int) -> DataFrame:
    """Return each document as a `row` struct, with its `text` and the merged spans to remove."""
    if min_bytes < WORD_BYTES:
        raise SettingsError(f"passages must be at least {WORD_BYTES} bytes long")
    duplicate_spans = (
        reduce(DataFrame.union, _find_duplicate_ranges(docs, min_bytes, group_bytes))
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.collect_set(F.struct("start", "end")).alias("found"))
        .selectExpr("key", f"{merge_spans('found')} AS spans")
    )
    join_key_sql = f"struct(bigint(doc_id) AS doc_id, {_TEXT_HASH}) AS key"
    return (
        docs.selectExpr(join_key_sql, "struct(*) AS row")
        .join(
            checkpoint_and_clean_shuffle(duplicate_spans).hint("shuffle_hash"),
            "key",
            "left",
        )
        .selectExpr(
            "row", "row.text AS text", "coalesce(spans, array()) AS removed_spans"
        )
    )


def _remaining_text_sql(start: str, end: str) -> str:
    """Build SQL to concatenate the text outside removed spans. Spark strings can hold any bytes."""
    substring_sql = nested_let_sql(
        {"low": start, "high": end}, "string(substring(whole, low + 1, high - low))"
    )
    gaps_sql = gaps_between("removed_spans", "length(whole)")
    return let_sql(
        "whole",
        _TEXT_BYTES_SQL,
        f"array_join(transform({gaps_sql}, gap -> {substring_sql}), '')",
    )


def _align_to_character_boundary(position: str, step: int) -> str:
    """Build SQL to move a byte offset in `whole` by `step` until it is on a UTF-8 boundary."""
    is_continuation_sql = (
        "substring(whole, at + 1, 1) >= X'80' AND substring(whole, at + 1, 1) < X'C0'"
    )
    return f"aggregate(array(1, 2, 3), {position}, (at, _) -> if({is_continuation_sql}, at + {step}, at))"


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_removed`, `removed_spans` and `kept_bytes` for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs
    earlier, either in a document with a smaller id or at a lower offset in the same document.
    Substrings are matched against the original input and never cross document boundaries. Null
    text is treated as empty, and null ids sort last. Rows with the same id and text count as one
    document and get the same result; other ties on id are broken by a hash of the text.
    `group_bytes` only controls partitioning granularity.
    """
    removed_bytes_sql = total("transform(removed_spans, span -> span.end - span.start)")
    return _with_removed_spans(
        docs.select("doc_id", "text"), min_bytes, group_bytes
    ).selectExpr(
        "row.doc_id AS doc_id",
        f"bigint(octet_length({TEXT_SQL})) AS n_bytes",
        f"bigint({removed_bytes_sql}) AS n_removed",
        "removed_spans",
        f"binary({_remaining_text_sql('gap.start', 'gap.end')}) AS kept_bytes",
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, drop_emptied: bool = False
) -> DataFrame:
    """Remove the spans reported by `find_repeated_passages` from `text`, preserving all columns.

    A character partially covered by a span is removed entirely, so the text stays valid UTF-8.
    Text without duplicate spans, including null, is unchanged. If `drop_emptied` is set, rows
    whose entire text is a single duplicate span are dropped.
    """
    remaining_sql = _remaining_text_sql(
        _align_to_character_boundary("gap.start", 1),
        _align_to_character_boundary("gap.end", -1),
    )
    deduplicated_text = F.expr(f"if(size(removed_spans) = 0, text, {remaining_sql})")
    docs_with_spans = _with_removed_spans(docs, min_bytes, GROUP_BYTES)
    if drop_emptied:
        docs_with_spans = docs_with_spans.filter(
            "NOT exists(removed_spans, s -> s.end - s.start = octet_length(text))"
        )
    return docs_with_spans.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")
