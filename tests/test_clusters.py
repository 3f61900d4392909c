"""Test the clustering jobs against the best of many reference k-means runs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from modelyard.models import kmeans
from modelyard.models.kmeans import fit_kmeans
from modelyard.plans import clusters, pictures
from tests.support.brute_force import (
    complete_rows,
    best_kmeans_cost,
    feature_matrix,
    squared_distances,
)
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import (
    read_records,
    read_output_rows,
    read_tuples,
    write_tables,
)


def assert_converged(x, assignments, k, tolerance):
    """Assert that clusters are non-empty, centred on their means and near the best reference cost."""
    labels, distances = (np.array([row[i] for row in assignments]) for i in (-2, -1))
    assert set(labels) == set(range(k))
    means = [x[labels == label].mean(axis=0) for label in range(k)]
    dist_to_means = np.sqrt(squared_distances(x, means))
    assert distances == pytest.approx(
        dist_to_means[range(len(x)), labels], abs=0.01 * distances.mean()
    )
    assert distances == pytest.approx(
        dist_to_means.min(axis=1), abs=0.01 * distances.mean()
    )
    assert (distances**2).sum() <= (1 + tolerance) * best_kmeans_cost(x, k, starts=10)
    return means


@pytest.mark.parametrize(
    ("job", "table", "key", "width", "k"),
    [
        (clusters.tumour_clusters, "tumours", "sample_id", 30, 2),
        (clusters.flower_clusters, "flowers", "flower_id", 4, 3),
    ],
    ids=["tumours", "flowers"],
)
def test_clusters_are_near_optimal(
    spark, filled_dir, out_dir, job, table, key, width, k
):
    complete = complete_rows(read_records(filled_dir, table), width)
    result = collect_by_key(job(spark, filled_dir, out_dir), key)
    assert len(result) == len(complete)
    means = assert_converged(
        feature_matrix(complete), [result[row[key]] for row in complete], k, 0.02
    )
    assert [mean[0] for mean in means] == sorted(mean[0] for mean in means)
    assert sum(
        cell["sample_count"] for cell in read_output_rows(out_dir, "scatter")
    ) == len(complete)
    assert len(read_output_rows(out_dir, "set_aside")) == len(
        read_records(filled_dir, table)
    ) - len(complete)


def test_sweep_reports_centre_size_and_cost_per_cluster(spark, filled_dir):
    x = feature_matrix(complete_rows(read_records(filled_dir, "flowers"), 4))
    sweep = rows(clusters.flower_cluster_count_sweep(spark, filled_dir))
    assert [row[:2] for row in sweep] == [
        (k, cluster_no) for k in range(2, 7) for cluster_no in range(k)
    ]
    for k in range(2, 7):
        cluster_rows = [row for row in sweep if row[0] == k]
        centres = [cluster[2:6] for cluster in cluster_rows]
        distances = squared_distances(x, centres)
        nearest = distances.argmin(axis=1)
        errors = distances.min(axis=1)
        assert centres == sorted(centres)
        assert [cluster[6] for cluster in cluster_rows] == np.bincount(nearest).tolist()
        assert [cluster[7] for cluster in cluster_rows] == pytest.approx(
            np.bincount(nearest, errors)
        )
        assert errors.sum() <= 1.1 * best_kmeans_cost(x, k, starts=20)


def test_species_table_matches_cluster_assignments(spark, filled_dir):
    assignments = collect_by_key(
        clusters.flower_clusters(spark, filled_dir), "flower_id"
    )
    labelled = [row for row in read_tuples(filled_dir, "flowers") if row[2] is not None]
    pairs = [
        (assignments[key].cluster_no, species)
        for key, _, species in labelled
        if key in assignments
    ]
    pair_counts = Counter(pairs)
    species_counts = Counter(species for _, species in pairs)
    assert rows(clusters.flower_cluster_species_table(spark, filled_dir)) == [
        (cluster_no, species, pair_counts[cluster_no, species], species_counts[species])
        for cluster_no in range(3)
        for species in sorted(species_counts)
    ]


def test_cluster_count_is_capped_at_distinct_points(spark, tmp_path):
    flowers = [(i, [float(i % 2)] * 4, 0 if i % 2 else None) for i in range(6)]
    data_dir = write_tables(tmp_path, flowers=flowers)
    assert rows(clusters.flower_clusters(spark, data_dir)) == [
        (i, i % 2, 0) for i in range(6)
    ]
    assert [
        row[0] for row in rows(clusters.flower_cluster_count_sweep(spark, data_dir))
    ] == [2, 2]
    assert rows(clusters.flower_cluster_species_table(spark, data_dir)) == [
        (1, 0, 3, 3)
    ]


def test_outliers_at_different_scales_get_separate_centres(spark):
    points = [[value] for value in (0.0, 0.0, 1.0, 3.0, 1e3, 1e6, 1e9, 1e12, 1e15)]
    df = spark.createDataFrame(enumerate(points), "id int, x array<double>")
    assert fit_kmeans(df, "id", "x", 6).centres == [
        [1.0],
        [1e3],
        [1e6],
        [1e9],
        [1e12],
        [1e15],
    ]
    assert fit_kmeans(df.filter("x[0] < 5"), "id", "x", 1).centres == [[1.0]]


@pytest.mark.parametrize(
    ("extra", "copies"), [([5.0, 3.0, 3.0, 1.0], 1_000), ([900.0] * 4, 1)]
)
def test_centres_from_few_candidates_converge_on_full_dataset(
    spark, sample_dir, monkeypatch, extra, copies
):
    monkeypatch.setattr(kmeans, "EXTRA_DRAWS", 10)
    x = np.vstack(
        [
            feature_matrix(complete_rows(read_records(sample_dir, "flowers"), 4)),
            [extra] * copies,
        ]
    )
    df = spark.createDataFrame(enumerate(x.tolist()), "id int, x array<double>")
    assert_converged(x, rows(kmeans.assign_clusters(df, "id", "x", 3)), 3, 0.02)


def test_extreme_outlier_does_not_mask_small_distant_cluster(spark):
    inliers = np.random.default_rng(0).normal(5, 1, (100_000, 4))
    x = np.vstack([inliers, [[1e6] * 4], [[1e3] * 4] * 3])
    table = pa.table({"id": range(len(x)), "x": list(x)})
    for ordered in (table, table[::-1]):
        centres = fit_kmeans(spark.createDataFrame(ordered), "id", "x", 3).centres
        assert np.array(centres) == pytest.approx(
            np.array([inliers.mean(axis=0), x[-1], x[-4]])
        )


def test_finds_all_distant_clusters_when_each_fills_a_sampling_round(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "EXTRA_DRAWS", 0)
    offsets = [0.0] * 100 + [1e2, 1e4, 1e6, 1e8]
    points = [[offset + i / 100] for offset in offsets for i in range(30)]
    df = spark.createDataFrame(enumerate(points), "id int, x array<double>")
    centres = np.ravel(fit_kmeans(df, "id", "x", 5).centres)
    assert centres == pytest.approx(np.unique(offsets) + 0.145)


def test_rejects_centres_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_BROADCAST_BYTES", 8)
    with pytest.raises(ValueError, match="too large"):
        fit_kmeans(spark.range(9).selectExpr("id", "array(id) AS x"), "id", "x", 2)


def test_rare_point_among_duplicates_counts_as_distinct(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "EXTRA_DRAWS", 0)
    df = spark.createDataFrame(
        enumerate([[0.1], [9.0]] * 500 + [[0.2]]), "id int, x array<double>"
    )
    assert fit_kmeans(df, "id", "x", 3).centres == [[0.1], [0.2], [9.0]]


def test_image_cluster_count_matches_class_count(spark, filled_dir, tmp_path):
    pooled = pictures.image_pooled_features(spark, filled_dir).collect()
    result = collect_by_key(clusters.image_clusters(spark, filled_dir), "image_id")
    x = np.array([row.features for row in pooled]) / 255
    k = len({r[1] for r in pooled} - {None})
    assert_converged(x, [result[row.image_id] for row in pooled], k, 0.15)

    reordered_dir = write_tables(
        tmp_path, image_arrays=read_tuples(filled_dir, "image_arrays")[::-1]
    )
    for row in clusters.image_clusters(spark, reordered_dir).collect():
        assert row[2:] == pytest.approx(result[row.image_id][2:])
