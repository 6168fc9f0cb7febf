import math
import random
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilowatch.errors import SettingsError
from kilowatch.llm import queries
from kilowatch.llm.tokens import packing, retrieval, tokenizing
from kilowatch.llm.tokens.bm25 import CorpusStatistics, InvertedIndex, PreparedQueries
from kilowatch.llm.tokens.packing import (
    PackingSettings,
    assemble_sequences,
    pack_by_retrieval,
)
from kilowatch.llm.tokens.retrieval import ShardedIndex
from kilowatch.llm.tokens.vocabularies import WORD_TOKENIZER_FILE, vocabulary_file
from tests.llm.support import create_documents_df, prose, with_conflicting_columns


def pack_with_checksums(docs_df, tokenizer=WORD_TOKENIZER_FILE, **settings):
    segments_df = pack_by_retrieval(
        docs_df, vocabulary_file(tokenizer), PackingSettings(**settings)
    )
    return queries.with_checksums(segments_df)


def validate_and_get_lengths(segments, rows, window, tokenizer=WORD_TOKENIZER_FILE):
    """Assert that every input token is in exactly one segment and return the sequence lengths."""
    encode = Tokenizer.from_file(vocabulary_file(tokenizer)).encode
    token_ids = {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    coverage, lengths = Counter(), Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        positions = range(segment.start, segment.start + segment.length)
        segment_tokens = np.array(
            [token_ids[segment.doc_id][pos] for pos in positions], "<u4"
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(segment_tokens),
            len(token_ids[segment.doc_id]),
        )
        assert segment.length > 0 and segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
        coverage.update((segment.doc_id, pos) for pos in positions)
    assert coverage == Counter(
        (i, pos) for i, _ in rows for pos in range(len(token_ids[i]))
    )
    assert max(lengths.values()) <= window
    return list(lengths.values())


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(1)
    passages = [
        (rng.zipf(1.3, rng.integers(1, 40)) % 200).astype("<u2") for _ in range(25)
    ]
    doc_freqs = np.array(
        [sum(term in passage for passage in passages) for term in range(200)]
    )
    n_tokens = sum(map(len, passages))
    index = InvertedIndex(passages, CorpusStatistics(doc_freqs, 25, n_tokens))

    def bm25_weight(term, passage):
        tf = (passage == term).sum()
        idf = math.log(26 / (doc_freqs[term] + 0.5))
        return (
            idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(passage) * 25 / n_tokens))
        )

    query = index.terms_of[3]
    expected = [
        sum(bm25_weight(term, passage) for term in query) for passage in passages
    ]
    assert index.scores(query) == pytest.approx(expected)


def make_trilingual_passages(n_passages):
    """Return synthetic passages (every 40th is noise), corpus stats and pairwise BM25 scores."""
    rng, passages = np.random.default_rng(2), []
    for i, length in enumerate(rng.integers(1, 300, n_passages)):
        token_ids = (
            rng.zipf(1.3, length) % 100 + i % 3 * 95
            if i % 40
            else rng.integers(0, 900, length)
        )
        passages.append(token_ids.astype("<u2"))
    passages[-30:] = passages[1:2] * 30
    tf = np.array([np.bincount(passage, minlength=900) for passage in passages])
    lengths = tf.sum(axis=1)
    doc_freqs = (tf > 0).sum(axis=0)
    length_norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None]
    weights = (
        np.log((n_passages + 1) / (doc_freqs + 0.5)) * tf * 2.2 / (tf + length_norm)
    )
    return (
        passages,
        CorpusStatistics(doc_freqs, n_passages, int(lengths.sum())),
        (tf > 0) @ weights.T,
    )


def test_pruning_skips_most_pairs_but_scores_all_that_meet_threshold():
    passages, corpus_stats, expected = make_trilingual_passages(3000)
    thresholds = np.sort(expected, axis=1)[:, -5]
    actual = np.full(expected.shape, np.nan)
    query_batch = PreparedQueries([*map(np.unique, passages)])
    is_unused = np.arange(3000) % 7 > 0
    for language in range(3):
        index = InvertedIndex(passages[language::3], corpus_stats)
        for rows, columns, scores in index.score_blocks(
            query_batch, is_unused[language::3], thresholds
        ):
            actual[np.ix_(rows, 3 * columns + language)] = scores
    is_scored = ~np.isnan(actual)
    np.testing.assert_allclose(actual[is_scored], expected[is_scored], rtol=1e-5)
    assert (
        is_scored[(expected >= thresholds[:, None]) & is_unused].all()
        and not is_scored[:, ~is_unused].any()
    )
    assert is_scored[:, is_unused].mean() < 0.5


def test_large_shard_is_scanned_once_for_hundreds_of_queries():
    passages, corpus_stats, expected = make_trilingual_passages(1000)
    index = InvertedIndex(passages * 12, corpus_stats)
    query_batch = PreparedQueries([*map(np.unique, passages)])
    block_sizes = []
    for rows, columns, scores in index.score_blocks(
        query_batch, np.ones(12_000, bool), np.zeros(1000)
    ):
        np.testing.assert_allclose(
            scores, expected[np.ix_(rows, columns % 1000)], rtol=1e-5
        )
        block_sizes.append(len(rows))
    assert sum(block_sizes) == 1000 and len(block_sizes) <= 2


@pytest.mark.parametrize("depth", [1, 20])
def test_hits_from_regrouped_shards_match_brute_force(spark, depth):
    passages, corpus_stats, scores = make_trilingual_passages(3000)
    rows = [
        (i // 2200, i // 1100, i, i, 0, 0, ids.tobytes())
        for i, ids in enumerate(passages)
    ]
    pools_df = spark.createDataFrame(
        rows, "pool shard key doc_id start doc_tokens ids".split()
    )
    pools_df = pools_df.repartitionById(2, F.col("pool").cast("int"))
    index = ShardedIndex(pools_df, np.dtype("<u2"), corpus_stats)
    keys = np.array([row.key for row in sorted(index.numbers().collect())])
    assert sorted(keys) == [*range(3000)]
    seeds = np.arange(2999, 0, -9)
    is_unused = np.arange(3000) % 4 > 0
    for seed, hits in zip(
        seeds, index.neighbours(seeds, is_unused, depth), strict=True
    ):
        seed_scores = scores[keys[seed], keys]
        assert is_unused[hits].all() and len(set(hits)) == depth
        assert seed_scores[hits] == pytest.approx(
            np.sort(seed_scores[is_unused])[::-1][:depth], rel=1e-5
        )


def test_scan_prunes_used_passages_and_hits_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "_PARTITION_TOKENS", 20_000, raising=False)
    passages, corpus_stats, scores = make_trilingual_passages(1200)
    rows = [(i % 12, 0, i, i, 0, 0, ids.tobytes()) for i, ids in enumerate(passages)]
    pools_df = spark.createDataFrame(
        rows, "pool shard key doc_id start doc_tokens ids".split()
    )
    pools_df = pools_df.repartitionById(
        2, F.col("pool").cast("int")
    ).sortWithinPartitions("pool")
    index = ShardedIndex(pools_df, np.dtype("<u2"), corpus_stats)
    keys = np.array([row.key for row in sorted(index.numbers().collect())])
    original_map = type(pools_df).mapInArrow
    scanned_dfs = []
    monkeypatch.setattr(
        type(pools_df),
        "mapInArrow",
        lambda df, *args: scanned_dfs.append(df) or original_map(df, *args),
    )

    def measure_bytes_scanned(is_unused):
        seeds = np.arange(1199, 0, -49)
        for seed, hits in zip(
            seeds, index.neighbours(seeds, is_unused, 5), strict=True
        ):
            seed_scores = scores[keys[seed], keys]
            assert is_unused[hits].all() and len(set(hits)) == 5
            assert seed_scores[hits] == pytest.approx(
                np.sort(seed_scores[is_unused])[::-1][:5], rel=1e-5
            )
        index_df = [df for df in scanned_dfs if "terms" in df.columns][-1]
        return index_df.selectExpr("sum(length(terms))").first()[0]

    full_bytes, fifth_bytes, sparse_bytes, restored_bytes = (
        measure_bytes_scanned(np.arange(1200) % n == 0) for n in (1, 5, 50, 2)
    )
    assert (
        fifth_bytes < 0.3 * full_bytes
        and sparse_bytes < 0.1 * full_bytes
        and restored_bytes == full_bytes
    )


def test_merges_similar_shards_within_size_limit(monkeypatch):
    passages, corpus_stats, expected = make_trilingual_passages(1200)
    shards = [
        (np.arange(i, 1200, 21), InvertedIndex(passages[i::21], corpus_stats))
        for i in range(21)
    ]
    assert len([*retrieval._merge_similar_shards(iter(shards))]) == 3
    max_shard_size = max(index.size for _, index in shards)
    monkeypatch.setattr(retrieval, "_MOST_JOINED", 2 * max_shard_size)
    merged = [*retrieval._merge_similar_shards(iter(shards))]
    assert sorted(np.concatenate([passage_ids for passage_ids, _ in merged])) == [
        *range(1200)
    ]
    for passage_ids, index in merged:
        assert index.size <= 3 * max_shard_size and len(set(passage_ids % 3)) == 1
        assert index.scores(np.unique(passages[5])) == pytest.approx(
            expected[5, passage_ids], rel=1e-5
        )


def test_collected_hits_use_four_bytes_each_and_are_not_copied(spark, monkeypatch):
    passages, corpus_stats, _ = make_trilingual_passages(600)
    rows = [(0, 0, i, i, 0, 0, ids.tobytes()) for i, ids in enumerate(passages)]
    pool_df = spark.createDataFrame(
        rows, "pool shard key doc_id start doc_tokens ids".split()
    )
    index = ShardedIndex(pool_df.coalesce(1), np.dtype("<u2"), corpus_stats)
    original_collect = retrieval.collected
    arrow_tables = []
    monkeypatch.setattr(
        retrieval,
        "collected",
        lambda df: arrow_tables.append(original_collect(df)) or arrow_tables[-1],
    )
    hits = index.neighbours(np.arange(600), np.ones(600, bool), 500)
    assert [*map(len, hits)] == [500] * 600 and arrow_tables[
        -1
    ].nbytes < 4.1 * 500 * 600
    buffers = [
        np.frombuffer(chunk.buffers()[2], np.uint8)
        for chunk in arrow_tables[-1][1].chunks
    ]
    assert all(any(np.shares_memory(row, buffer) for buffer in buffers) for row in hits)


def test_serialized_index_is_searched_without_copying():
    passages, corpus_stats, expected = make_trilingual_passages(200)
    halves = [slice(0, 101), slice(101, 200)]
    batch = pa.RecordBatch.from_pylist(
        [InvertedIndex(passages[x], corpus_stats).to_row() for x in halves]
    )
    terms_buffer = np.frombuffer(batch["terms"].buffers()[2], np.uint8)
    for half, index in zip(
        halves, InvertedIndex.from_rows(batch, np.dtype("<u2")), strict=True
    ):
        assert index.scores(np.unique(passages[5])) == pytest.approx(
            expected[5, half], rel=1e-5
        )
        assert np.shares_memory(index.terms_of[0], terms_buffer)


def test_merges_hits_from_many_partitions_with_few_sorts(monkeypatch):
    scores = np.random.default_rng(4).permutation(400)
    hit_lists = np.split(
        scores << 32 | (1 << 32) - 1 - np.arange(400), range(0, 400, 10)
    )
    batch = pa.record_batch(
        {"query": [7] * len(hit_lists), "hits": [x.tobytes() for x in hit_lists]}
    )
    original_sort, sort_calls = np.sort, []
    monkeypatch.setattr(
        np, "sort", lambda hits: sort_calls.append(hits) or original_sort(hits)
    )
    (merged,) = retrieval._merge_hits(10, [batch[:15], batch[15:]])
    assert merged["numbers"].to_pylist() == [
        np.argsort(-scores)[:10].astype(np.uint32).tobytes()
    ]
    assert len(sort_calls) <= 6


def test_tokenizer_is_loaded_only_on_executors(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "Tokenizer", None)
    rows = [(1, prose(1, 20))]
    assert (
        len(
            validate_and_get_lengths(
                pack_with_checksums(create_documents_df(spark, rows)).collect(),
                rows,
                2048,
            )
        )
        == 1
    )
    with pytest.raises(SettingsError, match="no id 49408"):
        pack_with_checksums(create_documents_df(spark, rows), end_id=49408)


def test_packing_layout_covers_each_token_once_and_pads_at_most_one_sequence(
    spark, larger_dir, given_texts
):
    segments = queries.packing_layout(spark, larger_dir).collect()
    lengths = validate_and_get_lengths(segments, given_texts, 2048)
    assert sum(length < 2048 for length in lengths) <= 1


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_handles_edge_case_rows_across_many_shards(spark, tokenizer):
    texts = [None, "", " \n", "It's ΟΔΟΣ\u00a0e \u0301 x<|endoftext|>y\x1cz"]
    texts += ["q" * 3000, prose(1, 9000)]
    rows = [*enumerate(texts), (None, "no id"), *[(9, prose(2, 20))] * 200]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "start ids topic shard salt"
    )
    segments = pack_with_checksums(
        docs_df, tokenizer, window=64, shard_tokens=2000
    ).collect()
    lengths = validate_and_get_lengths(segments, rows, 64, tokenizer)
    assert sum(lengths) > 0.97 * 64 * len(lengths)
    assert (
        max(
            Counter(
                i >> 32 for i in {segment.sequence_id for segment in segments}
            ).values()
        )
        < 70
    )


def test_packs_related_documents_together_regardless_of_partitioning(spark):
    rng = random.Random(3)
    topics = ["ship sail harbor wave", "oven flour sugar bake", "judge court law trial"]
    rows = [
        (i, " ".join(rng.choices([*topics[i % 3].split(), "the"], k=20)))
        for i in range(120)
    ]
    segments_df = pack_with_checksums(create_documents_df(spark, rows), window=84)
    topics_by_sequence = defaultdict(set)
    for segment in segments_df.collect():
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 3)
    assert [len(topic_ids) for topic_ids in topics_by_sequence.values()] == [1] * 30
    single_partition_df = pack_with_checksums(
        create_documents_df(spark, rows, partitions=1), window=84
    )
    assert sorted(single_partition_df.collect()) == sorted(segments_df.collect())
    for sequence in assemble_sequences(segments_df).collect():
        assert sequence.offsets == [0, 21, 42, 63]
        assert list(np.frombuffer(sequence.token_ids, "<u4")[20::21]) == [1] * 4


@pytest.mark.parametrize("scarce_hits", [False, True])
def test_packs_seeds_with_top_unused_neighbours_across_shards(
    spark, monkeypatch, scarce_hits
):
    if scarce_hits:
        monkeypatch.setattr(packing, "_HITS_AT_ONCE", 300)
    rows = [(i, prose(i % 60, 4 + i % 60 % 9)) for i in range(90)]
    segments = pack_with_checksums(
        create_documents_df(spark, rows), window=128, shard_tokens=300
    ).collect()
    assert (
        sum(length < 128 for length in validate_and_get_lengths(segments, rows, 128))
        <= 1
    )

    encode = Tokenizer.from_file(vocabulary_file(WORD_TOKENIZER_FILE)).encode
    term_counts = [
        Counter([*encode(text, add_special_tokens=False).ids, 1]) for _, text in rows
    ]
    terms = sorted(set().union(*term_counts))
    tf = np.array([[counts[term] for term in terms] for counts in term_counts])
    remaining_tokens = tf.sum(axis=1)
    idf = np.log(91 / ((tf > 0).sum(axis=0) + 0.5))
    weights = (
        idf
        * tf
        * 2.2
        / (
            tf
            + 1.2 * (0.25 + 0.75 * remaining_tokens / remaining_tokens.mean())[:, None]
        )
    )
    scores = (tf > 0) @ weights.T
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.offset == 0:
            seed_scores = scores[segment.doc_id]
        else:
            assert seed_scores[segment.doc_id] == pytest.approx(
                seed_scores[remaining_tokens > 0].max(), rel=1e-5
            )
        remaining_tokens[segment.doc_id] -= segment.length


def test_index_pass_count_does_not_grow_with_corpus_size():
    def count_passes(n_passages):
        def get_next_unused(seeds, is_unused, depth):
            unused = np.flatnonzero(is_unused)
            return unused.take(
                np.searchsorted(unused, seeds)[:, None] + [1], mode="wrap"
            )

        index = SimpleNamespace(
            lengths=np.full(n_passages, 32), neighbours=get_next_unused
        )
        windows_per_pass = [*map(len, packing.fill_windows(index, 64))]
        assert sum(windows_per_pass) == n_passages // 2
        return len(windows_per_pass)

    assert count_passes(1 << 17) == count_passes(1 << 16)


def test_many_empty_documents_do_not_skew_shards(spark):
    segments_df = pack_with_checksums(
        spark.range(60_000).selectExpr("id AS doc_id", "'' AS text")
    )
    sizes = [
        row[1]
        for row in segments_df.groupBy(F.shiftright("sequence_id", 32))
        .count()
        .collect()
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 16_000


def test_empty_input_returns_no_rows(spark):
    assert pack_with_checksums(create_documents_df(spark, [])).collect() == []
