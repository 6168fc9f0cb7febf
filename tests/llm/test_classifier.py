import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch.llm import queries
from kilowatch.llm.quality.classifier import (
    FourierMap,
    fit_classifier,
    fit_isotonic_curve,
)
from kilowatch.llm.quality.statistics import with_statistics
from kilowatch.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def scores(spark, rows, labels):
    stats_df = with_statistics(
        with_conflicting_columns(create_documents_df(spark, rows), "score label inputs")
    )
    labels = create_small_df(spark, labels, "doc_id bigint, quality int")
    scored_df = fit_classifier(stats_df, labels).with_scores(stats_df)
    return scored_df.select("doc_id", "score").collect()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierMap.draw(scales, 20_000, seed=2)(points)[:, :-1]
    kernel = np.exp(-(((points - points[:, None]) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    raw_scores, probabilities = fit_isotonic_curve(
        [(1, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (2, 2.0, 2)]
    )
    assert (list(raw_scores), list(probabilities)) == ([0.0, 0.5, 1.0], [0.0, 0.5, 1.0])


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, larger_dir):
    results = collect_by_id(queries.quality_scores(spark, larger_dir))
    for doc_id, row in results.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = queries.read_table(spark, larger_dir, "labels").collect()
    held_out = [
        (row.quality, results[row.doc_id])
        for row in labels
        if results[row.doc_id].held_out
    ]
    assert np.mean([label == row.predicted for label, row in held_out]) > 0.96
    assert np.mean([(label - row.score) ** 2 for label, row in held_out]) < 0.03


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, given_dir, tmp_path
):
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = queries.read_table(spark, given_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_table(spark, given_dir, "documents").select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_by_id(queries.quality_scores(spark, str(d)))
        for d in (given_dir, tmp_path)
    )
    assert all(
        row.score == pytest.approx(after[i].score, abs=1e-6)
        for i, row in before.items()
    )


def test_handles_edge_case_texts_and_labels(spark):
    # The low-quality samples are prose deliberately corrupted for the test.
    rows = [
        (i, prose(i).replace(" ", "### ") if i % 2 else prose(i)) for i in range(60)
    ]
    labels = [(i, 1 - i % 2) for i in range(50)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    rows += [(60, None), (61, ""), (62, prose(62, 50_000)), (None, prose(0)), rows[2]]
    scored_rows = scores(spark, rows, labels)
    results = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in results.values()
    )
    assert [results[i] > 0.5 for i in range(50, 60)] == [True, False] * 5
    assert results[60] == pytest.approx(results[61]) and results[None] == pytest.approx(
        results[0]
    )


def test_scores_default_to_one_half_without_labels(spark):
    assert scores(spark, [(1, prose(1))], []) == [(1, 0.5)]
    assert scores(spark, [], []) == []
