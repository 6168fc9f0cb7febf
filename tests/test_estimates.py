"""Test queries that have no exact SQL reference using brute force, round trips and error bounds."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kilowatch.fields import LABEL, MEASURES, WIRE_NAMES
from kilowatch.models import kmeans
from kilowatch.plans import message_log, statistics
from kilowatch.queries import analysis, cleaning, folder, intake, serving
from kilowatch.streaming.activity import hourly_reporting
from tests.support.compare import assert_rows, load_readings_pdf


def assert_is_quantile(estimate, values, probability, rank_error):
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_column_quantiles_are_within_rank_error(spark, learnable_dir):
    readings_pdf = load_readings_pdf(learnable_dir)
    rows = analysis.approx_column_quantiles(spark, learnable_dir).collect()
    assert len(rows) == 105
    for row in rows:
        values = readings_pdf[row.column_name].dropna()
        assert row.present_values == len(values)
        assert_is_quantile(row.value, values, row.pct / 100, 0.001)


def test_suggested_thresholds_are_within_rank_error(spark, data_dir):
    grouped_loads = (
        load_readings_pdf(data_dir).dropna(subset=LABEL).groupby("meter_id")[LABEL]
    )
    loads_by_meter = {
        meter_id: values for meter_id, values in grouped_loads if len(values) >= 30
    }
    rows = serving.approx_alert_thresholds(spark, data_dir).collect()
    assert {row.meter_id for row in rows} == set(loads_by_meter)
    for row in rows:
        values = loads_by_meter[row.meter_id]
        assert row.row_count == len(values)
        assert row.share_above_default == pytest.approx((values > 10).mean())
        assert_is_quantile(row.warn_kw, values, 0.95, 0.002)
        assert_is_quantile(row.alert_kw, values, 0.99, 0.002)


def test_approx_reporting_counts_are_close_to_exact_counts(spark, data_dir):
    def group_by_hour(df):
        pdf = df.toPandas()
        return dict(list(pdf.groupby(pdf.received_at.dt.floor("h"))))

    messages_by_hour = group_by_hour(folder.messages(spark, data_dir))
    decoded_by_hour = group_by_hour(intake.decode_messages(spark, data_dir))
    rows = intake.approx_reporting_meters(spark, data_dir).collect()
    assert sorted(row.hour_start for row in rows) == sorted(messages_by_hour)
    for row in rows:
        hour = pd.Timestamp(row.hour_start)
        keys = (
            decoded_by_hour.get(hour, pd.DataFrame())
            .reindex(columns=["meter_id", "read_at"])
            .dropna()
        )
        assert row.messages == len(messages_by_hour[hour])
        assert row.approx_meters == pytest.approx(
            messages_by_hour[hour].meter_id.nunique(), rel=0.05
        )
        assert row.approx_readings == pytest.approx(
            len(keys.drop_duplicates()), rel=0.05
        )


def test_reporting_counts_stay_accurate_at_high_cardinality(spark):
    messages = spark.range(60_000).selectExpr(
        "id div 2 AS meter_id",
        "TIMESTAMP_NTZ '2025-03-01 10:20:00' AS received_at",
        """binary('{"Timestamp": "2025-03-01T10:00:0' || id % 2 || '"}') AS payload""",
    )
    counts = hourly_reporting(messages).first()
    assert counts[1:] == pytest.approx((60_000, 30_000, 60_000), rel=0.03)


def iterative_sigma_clip(values):
    remaining, iterations = values, 0
    while True:
        mean = remaining.mean()
        stddev = remaining.std() if remaining.nunique() > 1 else 0.0
        lower = mean - 3 * stddev
        upper = mean + 3 * stddev
        inliers = remaining[remaining.between(lower, upper)]
        if iterations == 20 or stddev == 0 or len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                mean,
                stddev,
                lower,
                upper,
            )
        remaining, iterations = inliers, iterations + 1


def test_iterated_limits_match_per_column_sigma_clipping(spark, data_dir):
    readings_pdf = load_readings_pdf(data_dir)
    expected = [
        (name, *iterative_sigma_clip(readings_pdf[name].dropna()))
        for name in (*MEASURES, LABEL)
    ]
    assert_rows(analysis.iterated_sigma_limits(spark, data_dir), expected)


def test_sigma_clipping_stops_at_max_iterations_or_zero_variance(spark):
    df = spark.range(200).selectExpr(
        "IF(id < 30, pow(10, id), sin(id)) AS steep", "IF(id = 0, 99D, 0.1D) AS flat"
    )
    pdf = df.toPandas()
    expected = [(name, *iterative_sigma_clip(pdf[name])) for name in pdf]
    assert [row[1] for row in expected] == [20, 1]
    assert_rows(statistics.fit_iterative_limits(df, df.columns), expected)


def test_train_test_ratio_holds_per_meter_and_month(spark, learnable_dir):
    split_pdf = cleaning.split_train_test(spark, learnable_dir).toPandas()
    readings_pdf = load_readings_pdf(learnable_dir).drop_duplicates("reading_id")
    assert sorted(split_pdf.reading_id) == sorted(readings_pdf.reading_id)
    joined_pdf = readings_pdf.merge(split_pdf[["reading_id", "side"]])
    for group_key in (
        joined_pdf.reading_id * 0,
        joined_pdf.meter_id,
        joined_pdf.read_at.dt.to_period("M"),
    ):
        counts = (
            (joined_pdf.side == "test")
            .groupby(group_key)
            .agg(["sum", "size"])
            .query("size >= 100")
        )
        assert (
            abs(counts["sum"] - 0.2 * counts["size"]) <= 2.5 * counts["size"] ** 0.5
        ).all()


def test_encoded_readings_round_trip_exactly(spark, data_dir, tmp_path):
    readings_pdf = (
        load_readings_pdf(data_dir)
        .drop_duplicates("reading_id")
        .set_index("reading_id")
    )
    output_dir = tmp_path / "replay"
    rows = message_log.export_for_replay(
        folder.readings(spark, data_dir), str(output_dir)
    ).collect()
    assert len(rows) == len(readings_pdf)
    for row in rows:
        source = readings_pdf.loc[row.reading_id].dropna()
        expected = (
            {"Timestamp": source.read_at.isoformat()} if "read_at" in source else {}
        )
        expected |= {
            WIRE_NAMES[name]: source[name] for name in MEASURES if name in source
        }
        assert list(json.loads(row.payload).items()) == list(expected.items())
        assert (row.timestamp_text, row.key_count) == (
            expected.get("Timestamp"),
            len(expected),
        )
    output_text = "".join(
        Path(part).read_text("utf-8") for part in output_dir.glob("meter_id=*/part-*")
    )
    assert sorted(output_text.splitlines()) == sorted(row.payload for row in rows)


def assert_clustering_converged(result: pd.DataFrame, key_col: str, vector_col: str):
    points = np.stack(result[vector_col])
    cluster_ids = sorted(set(result.cluster_no))
    centroids = np.stack(
        [
            points[result.cluster_no == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(result.sort_values(key_col).cluster_no.unique()) == list(
        range(1, len(cluster_ids) + 1)
    )
    assert (distances.argmin(axis=1) + 1 == result.cluster_no).all()
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)


def best_clustering_over_restarts(points, k):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(300):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_meters_are_clustered_by_daily_load_shape(spark, learnable_dir):
    pdf = load_readings_pdf(learnable_dir)
    hourly_means = (
        pdf.groupby(["meter_id", pdf.read_at.dt.hour])
        .power_kw.mean()
        .unstack()
        .dropna()
    )
    shapes = hourly_means.div(hourly_means.mean(axis=1), axis=0)[
        hourly_means.mean(axis=1) > 0
    ]
    result = (
        analysis.load_shape_clusters(spark, learnable_dir)
        .orderBy("meter_id")
        .toPandas()
    )
    assert list(result.meter_id) == list(shapes.index)
    np.testing.assert_allclose(np.stack(result["shape"]), shapes)
    assert set(result.cluster_no) == {1, 2, 3, 4}
    assert_clustering_converged(result, "meter_id", "shape")
    assert (result.distance**2).sum() <= 1.01 * best_clustering_over_restarts(
        shapes.to_numpy(), 4
    )


def test_clustering_isolates_single_outlier_in_large_input(spark):
    point_expr = "array(id % 3 * 4 + sin(id), IF(id = 77, 500D, cos(id))) AS point"
    points_df = spark.range(3000).selectExpr("id", point_expr)
    result = kmeans.assign_clusters(points_df, "id", "point", 2, 4).toPandas()
    assert_clustering_converged(result, "id", "point")
    assert sorted(result.cluster_no.value_counts()) == [1, 999, 1000, 1000]


def test_clustering_large_input_is_near_optimal_regardless_of_partitioning(spark):
    point_expr = (
        "array(pow(id % 7, 2) + sin(id), id % 7 % 2 * 9 + cos(id * 3)) AS point"
    )
    dfs = (
        spark.range(0, 6000, 1, num_partitions).selectExpr("id", point_expr)
        for num_partitions in (1, 5)
    )
    baseline, partitioned = (
        kmeans.assign_clusters(df, "id", "point", 2, 4).orderBy("id").toPandas()
        for df in dfs
    )
    assert list(baseline.cluster_no) == list(partitioned.cluster_no)
    assert (baseline.distance**2).sum() <= 1.01 * best_clustering_over_restarts(
        np.stack(baseline.point), 4
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = spark.range(9).select(
        "id", F.array(F.col("id") % 2 * 0.1).alias("point")
    )
    actual = kmeans.assign_clusters(points_df, "id", "point", 1, 4).select(
        "id", "cluster_no", "distance"
    )
    assert_rows(actual, [(i, i % 2 + 1, 0.0) for i in range(9)])
