import random
from itertools import combinations

import pytest

from kilowatch.llm import queries
from kilowatch.llm.common.components import connected_components
from kilowatch.llm.dedup.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from kilowatch.session import create_small_df
from tests.llm.support import (
    create_documents_df,
    reference_simhash,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_groups(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def expected_rows(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id, _ in rows
    )


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [(i, i + 1) for i in range(-200, 200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(9999, i) for i in range(2000, 2500)] * 2
    edges += [tuple(rng.sample(range(3000, 3600), 2)) for _ in range(300)]
    result_df = connected_components(
        create_small_df(spark, [*edges, (7777, 7777)], "a bigint, b bigint")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_simhash_query_matches_brute_force(spark, larger_dir, given_texts):
    result_df = queries.simhash_near_duplicates(spark, larger_dir)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(result_df.collect()) == expected_rows(given_texts)


def test_clusters_match_reference_without_broadcast_joins(spark, large_lookups):
    rows = [(i, prose(i % 4, 900) + " end" * (i % 3)) for i in range(30)]
    assert sorted(
        cluster_by_simhash(create_documents_df(spark, rows)).collect()
    ) == expected_rows(rows)


@pytest.mark.parametrize("distance", [3, 4])
def test_bucket_tiling_preserves_connected_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < 250:
        flipped_bits = rng.sample(range(rng.choice([32, 64])), rng.randint(0, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
    ]
    fingerprints_df = create_small_df(spark, signed_rows, "doc_id bigint, node bigint")
    result_df = link_fingerprints(fingerprints_df, distance, slice_rows=4).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == reference_groups(
        dict(enumerate(fingerprints)), distance
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "ONE\ttwo",
        "É a b",
        "é a b",
        "a\u00a0b c d",
    ]
    rows = [
        *enumerate([*texts, prose(1, 60_000), prose(1, 60_000) + " end"]),
        (3, "One"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "node fingerprint component_id key_rows"
    )
    assert sorted(cluster_by_simhash(docs_df).collect()) == expected_rows(rows)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    a, b, c = (prose(seed) for seed in range(3))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (2, a + " "),
        (None, a),
        (7, b),
        (None, c),
        (9, None),
        (10, ""),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "key row node")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 2, 7, 9]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []
