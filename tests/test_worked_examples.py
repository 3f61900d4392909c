"""Test jobs against hand-computed results on small synthetic tables."""

from math import inf, log, nan

import numpy as np
import pytest

from modelyard.operators import metrics
from modelyard.plans import (
    exports,
    housing,
    passengers,
    picture_folders,
    preparation,
    scores,
    training_runs,
    tumours,
)
from tests.support.awkward import PASSENGER_EXPORTS, at
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_output_rows, write_tables

PASSENGERS = [
    (30, 1, 1, "Ada", "female", 20.0, 0, 0, "T1", 3.0, None, "S"),
    (10, 0, 3, "Bo", "male", nan, 1, 0, "T1", None, "", None),
    (20, None, 3, "Cy", None, 45.0, 0, 2, "T0", -1.0, None, "C"),
]
PLATEAU_LOSSES = [0.9, 0.5, 0.6, 0.6, 0.6, 0.6, 0.6, 0.1, 0.1]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    image_paths = "Train/b/1.PNG Train/b/2.jpg Train/B/1.bmp Train/b/3.txt Test/b/1.tif Test/c/1.png".split()
    score_pairs = [(0, 4), (5, 2), (5.1, 2), (10, 0), (nan, 9)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        passengers=PASSENGERS,
        districts=[(1, [0.5, nan, inf], nan), (2, None, 2.5)],
        tumours=[
            (1, [0.0, 7.0], 0),
            (2, [1.0, 7.0], 0),
            (3, [100.0, 7.0], 1),
            (4, [900.0, 1.0], None),
        ],
        image_files=[(*path.rsplit("/", 1), at(0), b"") for path in image_paths],
        class_scores=[
            (1, 7, "pets", 0, [0.5, 0.5], at(0)),
            (2, 7, "pets", 1, [0.9, 0.1], at(0)),
            (2, 7, "pets", 1, [0.9, 0.1], at(0)),
            (3, 8, "pets", 0, [0.8, 0.2], at(0)),
            (4, 8, "pets", 2, [0.8, 0.2], at(0)),
        ],
        value_scores=[(i, 1, *pair, at(0)) for i, pair in enumerate(score_pairs)],
        epoch_logs=[
            (1, 1, 9.0, 9.0, 9.0, 9.0, at(0)),
            (1, 1, 0.8, 0.6, 0.7, inf, at(1)),
            *(
                (2, epoch, 1.0, 0.5, loss, epoch / 10, at(epoch))
                for epoch, loss in enumerate(PLATEAU_LOSSES, 1)
            ),
        ],
        codebook=[
            ("passenger_columns", 5, "Age", "in years"),
            ("district_features", 2, "med_inc", None),
            ("district_features", 1, "house_age", None),
            ("district_features", 0, "longitude", None),
            ("pets", 1, "dog", None),
        ],
    )


def test_passenger_preview(spark, data_dir, tmp_path):
    preview_df = passengers.passenger_preview(spark, data_dir).select(
        "full_name", "row_no", "row_count"
    )
    assert rows(preview_df) == [("Ada", 2, 3), ("Bo", 0, 3), ("Cy", 1, 3)]
    larger_data_dir = write_tables(
        tmp_path, passengers=[(i, *PASSENGERS[0][1:]) for i in range(12)]
    )
    head_and_tail_rows = rows(passengers.passenger_preview(spark, larger_data_dir))
    assert [row[0] for row in head_and_tail_rows] == [0, 1, 2, 3, 4, 7, 8, 9, 10, 11]


def test_passenger_data_dictionary(spark, data_dir):
    data_dictionary = collect_by_key(
        passengers.passenger_data_dictionary(spark, data_dir), "column_name"
    )
    assert len(data_dictionary) == 12
    assert data_dictionary["age"] == ("age", 5, "double", "in years", 1, 2)
    assert data_dictionary["cabin"] == ("cabin", 10, "string", None, 2, 1)
    assert data_dictionary["pclass"] == ("pclass", 2, "bigint", None, 0, 2)


def test_passenger_value_counts(spark, data_dir):
    assert rows(passengers.passenger_value_counts(spark, data_dir)) == [
        ("cabin", "", 1, 1),
        ("embarked", "C", 1, 1),
        ("embarked", "S", 1, 2),
        ("sex", "female", 1, 1),
        ("sex", "male", 1, 2),
        ("ticket", "T0", 1, 2),
        ("ticket", "T1", 2, 1),
    ]


def test_passenger_features(spark, data_dir):
    assert rows(preparation.passenger_features(spark, data_dir)) == [
        (10, 0, 3, 1, 32.5, 1, 0, pytest.approx(log(2)), 0),
        (20, None, 3, None, 45.0, 0, 2, None, 0),
        (30, 1, 1, 0, 20.0, 0, 0, pytest.approx(log(4)), 1),
    ]


def test_district_named_features(spark, data_dir):
    assert rows(housing.district_named_features(spark, data_dir)) == [
        (1, inf, *[None] * 6, 0.5, None),
        (2, *[None] * 8, 2.5),
    ]


def test_tumour_scatter_grid(spark, data_dir):
    assert rows(tumours.tumour_scatter_grid(spark, data_dir)) == [
        (0, 0, 0, 2, 0.5, 7.0),
        (1, 49, 0, 1, 100.0, 7.0),
    ]


def test_image_class_index(spark, data_dir):
    assert rows(picture_folders.image_class_index(spark, data_dir)) == [
        ("B", 0, 1, 0, None),
        ("b", 1, 2, 1, 0.5),
        ("c", None, 0, 1, None),
    ]


def test_model_leaderboard(spark, data_dir):
    assert rows(scores.model_leaderboard(spark, data_dir)) == [
        ("pets", 7, 2, 0.5, 2, 1, "dog", 0.0),
        ("pets", 8, 1, 1.0, 1, 0, None, 1.0),
    ]


def test_predicted_vs_actual_grid(spark, data_dir):
    assert rows(scores.predicted_vs_actual_grid(spark, data_dir)) == [
        (1, 0, 49, 1),
        (1, 25, 25, 2),
        (1, 49, 0, 1),
    ]


def test_learning_curves(spark, data_dir):
    assert rows(training_runs.learning_curves(spark, data_dir).where("run_id = 1")) == [
        (1, 1, "accuracy", "training", 0.6),
        (1, 1, "accuracy", "validation", None),
        (1, 1, "loss", "training", 0.8),
        (1, 1, "loss", "validation", 0.7),
    ]


def test_training_run_ranking(spark, data_dir):
    assert rows(training_runs.training_run_ranking(spark, data_dir)) == [
        (1, 1, 0.7, None, 0, 0.001, 2),
        (2, 2, 0.5, 0.2, 2, pytest.approx(0.0002), 1),
    ]


def test_confusion_matrix_is_dense_for_large_and_small_groups(spark):
    large_df = spark.range(600).selectExpr(
        "1 AS model", "id AS truth", "id div 2 AS guess"
    )
    small_df = spark.range(2).selectExpr("NULL AS model", "0L AS truth", "1L AS guess")
    cells = metrics.confusion_matrix(
        large_df.union(small_df), "truth", "guess", ["model"]
    ).toPandas()
    matrix = cells[cells.model == 1].pivot(
        index="true_class", columns="predicted_class"
    )["item_count"]
    assert (matrix.to_numpy() == np.eye(600)[np.arange(600) // 2]).all()
    assert sorted(cells[cells.model.isna()].item_count) == [0, 0, 0, 2]


def test_infers_column_types_from_raw_csv_directories(spark, tmp_path, out_dir):
    for file_name, export, csv_text in PASSENGER_EXPORTS:
        (tmp_path / "passenger_exports" / export).mkdir(parents=True, exist_ok=True)
        (tmp_path / "passenger_exports" / export / file_name).write_bytes(
            csv_text.encode()
        )
    assert rows(
        exports.passenger_csv_inferred_types(spark, str(tmp_path), out_dir)
    ) == [
        ("a b", "Day", "string", 1, 3, 1, None, None, None),
        ("a b", "Fare", "double", 3, 1, 3, -5.0, 2.0, -2 / 3),
        ("a b", "Gone", "double", 0, 4, 0, None, None, None),
        ("a b", "Id", "bigint", 3, 1, 2, -4.0, 7.0, 10 / 3),
        ("a b", "No. 1", "string", 3, 1, 3, None, None, None),
        ("header only", "Id", "double", 0, 0, 0, None, None, None),
        ("names", "", "string", 1, 2, 1, None, None, None),
        ("names", "X", "string", 1, 2, 1, None, None, None),
        ("names", "big", "double", 1, 2, 1, 2.0**63, 2.0**63, 2.0**63),
        ("names", "late", "double", 2, 1, 1, 0.0, 0.0, 0.0),
        ("names", "x", "bigint", 2, 1, 2, 1.0, 3.0, 2.0),
    ]
    expected_row = {"Id": -4, "Fare": -5.0, "No. 1": " 7", "Day": None, "Gone": None}
    assert expected_row in read_output_rows(out_dir, "tables/export=a b")
    assert sorted(
        row["line_no"] for row in read_output_rows(out_dir, "quarantine")
    ) == [4, 5]


def test_mean_is_accurate_for_extreme_magnitudes(spark, tmp_path):
    csv_text = (
        "huge,mixed,tiny\n1e308,1.5e308,1e-320\n1e308,1.5e308,3e-320\n1e308,-1.5e308\n"
    )
    input_dir = write_tables(
        tmp_path, passenger_exports=[("a.csv", "extremes", csv_text)]
    )
    means_df = exports.passenger_csv_inferred_types(spark, input_dir).select(
        "column_name", "mean_number"
    )
    assert rows(means_df) == [
        ("huge", 1e308),
        ("mixed", pytest.approx(5e307)),
        ("tiny", 2e-320),
    ]


def test_district_scoring_imputes_missing_features_with_training_medians(
    spark, tmp_path, out_dir
):
    feature_vectors = [*np.eye(8).tolist(), [0.0] * 8, *[[2.0] * 8] * 9]
    training_rows = [
        (i, x, 10 + float(np.arange(1, 9) @ x)) for i, x in enumerate(feature_vectors)
    ]
    unlabelled_rows = [
        (-1, None, None),
        (-2, [1.0] * 9, nan),
        (-3, [nan, 0.0, inf, 0.0], -inf),
    ]
    input_dir = write_tables(
        tmp_path / "all", districts=[*training_rows, *unlabelled_rows, (-4, [9.0], 1.0)]
    )
    assert rows(housing.score_unvalued_districts(spark, input_dir, out_dir)) == [
        (-3, 6, pytest.approx(10 + 1.5 * 30)),
        (-2, 0, pytest.approx(10 + 36)),
        (-1, 8, pytest.approx(10 + 1.5 * 36)),
    ]
    assert len(read_output_rows(out_dir, "estimates")) == 3
    unlabelled_dir = write_tables(tmp_path / "unvalued", districts=unlabelled_rows)
    assert rows(housing.score_unvalued_districts(spark, unlabelled_dir)) == []
