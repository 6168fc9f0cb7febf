from collections import Counter

import numpy as np
import pytest

from kilowatch.llm import queries
from kilowatch.llm.dedup.embeddings import cluster_embeddings
from kilowatch.llm.dedup.lattice import (
    ROOTS,
    probes_stored_bucket,
    nearest_lattice_point,
    plan_lsh_tables,
)
from kilowatch.session import create_small_df
from tests.llm.support import reference_connected_components, with_conflicting_columns


def create_vectors_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return create_small_df(spark, rows, schema).repartition(3)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def vectors_with_similarity(rng, originals, cosine):
    noise = rng.normal(size=originals.shape)
    orthogonal = l2_normalize(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    return cosine * originals + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(rows):
    ids, embeddings, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalize(embeddings) @ l2_normalize(embeddings).T >= 0.93) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (i, degree, components[i], i == components[i])
        for i, degree in zip(ids, adjacency.sum(1))
    )


def test_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(scale=3, size=(500, 8))
    nearest = nearest_lattice_point(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000, 100_000_000])
def test_lsh_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(2)
    family = plan_lsh_tables(corpus_size, 0.93, 0.999)
    originals = l2_normalize(rng.normal(size=(1500, 64)))
    a = family.cells(originals)
    b = family.cells(vectors_with_similarity(rng, originals, 0.93))
    collisions = [
        probes_stored_bucket(a[:, t], b[:, t]) | probes_stored_bucket(b[:, t], a[:, t])
        for t in range(family.tables)
    ]
    assert np.any(collisions, axis=0).mean() > 0.99
    assert probes_stored_bucket(a[1:, 0], a[:-1, 0]).mean() < 0.06


def test_links_only_pairs_above_similarity_threshold(spark):
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.normal(size=(600, 64)))
    above_threshold = vectors_with_similarity(rng, originals[:400], 0.93001)
    below_threshold = vectors_with_similarity(rng, originals[400:], 0.92999)
    rows = [
        (i, v.tolist(), i % 2)
        for i, v in enumerate([*originals, *(7 * above_threshold), *below_threshold])
    ]
    link_counts = dict(
        cluster_embeddings(create_vectors_df(spark, rows))
        .select("vec_id", "n_links")
        .collect()
    )
    assert all(
        link_counts[vec_id] <= n_links for vec_id, n_links, *_ in reference_groups(rows)
    )
    assert sum(link_counts.values()) >= 0.99 * 800


@pytest.mark.parametrize("slice_rows", [16, 1024])
def test_counts_links_once_in_dense_clusters_and_chains(spark, slice_rows):
    rng = np.random.default_rng(4)
    cluster = vectors_with_similarity(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 32))), 150, axis=0), 0.985
    )
    chain = [l2_normalize(rng.normal(size=(1, 32)))]
    while len(chain) < 40:
        chain.append(vectors_with_similarity(rng, chain[-1], 0.95))
    vectors = [
        *cluster,
        *cluster[:20],
        *np.concatenate(chain),
        *rng.normal(size=(100, 32)),
    ]
    rows = [
        (int(i), v.tolist(), 1) for i, v in zip(rng.permutation(len(vectors)), vectors)
    ]
    result_df = cluster_embeddings(
        create_vectors_df(spark, rows), slice_rows=slice_rows
    )
    assert sorted(result_df.collect()) == reference_groups(rows)


def test_clusters_match_reference_without_broadcast_joins(spark, large_lookups):
    rows = [(i, [1.0, i % 20 / 500, i % 2], 1) for i in range(60)]
    result_df = cluster_embeddings(create_vectors_df(spark, rows), slice_rows=4)
    assert sorted(result_df.collect()) == reference_groups(rows)


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    linked_rows = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1, 2.1], 1),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows + linked_rows), "node copies kept content"
    )
    expected = [(i, 0, i, True) for i, *_ in rows] + [
        (i, 3, 30, i == 30) for i, *_ in linked_rows
    ]
    assert Counter(cluster_embeddings(vectors_df).collect()) == Counter(expected)


def test_near_duplicates_query_matches_brute_force(spark, given_dir):
    rows = queries.read_table(spark, given_dir, "embeddings").collect()
    result_df = queries.embedding_near_duplicates(spark, given_dir)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(result_df.collect()) == reference_groups(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_vectors_df(spark, [])).collect() == []
