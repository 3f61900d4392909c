"""Test the linear and logistic regression jobs against NumPy reference solutions."""

import math

import numpy as np
import pytest

from modelyard.models.linear import fit_linear
from modelyard.plans import housing, tumours
from tests.support import brute_force
from tests.support.brute_force import (
    predict_probability,
    complete_rows,
    least_squares,
    feature_matrix,
    add_intercept,
)
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_records, read_output_rows, write_tables


def usable_districts(data_dir):
    districts = complete_rows(read_records(data_dir, "districts"), 8)
    valid_rows = [
        row for row in districts if np.isfinite(np.float64(row["house_value"]))
    ]
    values = np.array([row["house_value"] for row in valid_rows])
    return (
        [row["district_id"] for row in valid_rows],
        feature_matrix(valid_rows),
        values,
    )


def diagnosed_samples(data_dir):
    samples = complete_rows(read_records(data_dir, "tumours"), 30)
    valid_rows = [row for row in samples if row["diagnosis"] in (0, 1)]
    diagnoses = np.array([row["diagnosis"] for row in valid_rows])
    return (
        [row["sample_id"] for row in valid_rows],
        feature_matrix(valid_rows),
        diagnoses,
    )


def pad_features(features, width):
    return np.array([*(features or []), *[None] * width][:width], float)


def test_house_value_model_is_fit_on_training_split_only(spark, filled_dir, out_dir):
    ids, x, y = usable_districts(filled_dir)
    result = collect_by_key(
        housing.house_value_regression(spark, filled_dir, out_dir), "district_id"
    )
    assert set(result) == set(ids)
    is_test = np.array([result[district_id].split == "test" for district_id in ids])
    assert is_test.sum() == math.ceil(len(ids) / 5)
    expected = add_intercept(x) @ least_squares(x[~is_test], y[~is_test])
    assert [result[district_id].predicted for district_id in ids] == pytest.approx(
        expected, abs=1e-8 * y.std()
    )
    mse = np.mean((expected - y)[is_test] ** 2)
    assert result[ids[0]][-2:] == pytest.approx((mse, 1 - mse / y[is_test].var()))
    assert (
        sum(
            cell["item_count"]
            for cell in read_output_rows(out_dir, "predicted_vs_actual")
        )
        == is_test.sum()
    )
    assert len(read_output_rows(out_dir, "set_aside")) == len(
        read_records(filled_dir, "districts")
    ) - len(ids)


def test_coefficients_and_error_map_match_least_squares(spark, filled_dir):
    _, x, y = usable_districts(filled_dir)
    expected = least_squares(x, y)
    terms = rows(housing.house_value_coefficients(spark, filled_dir))
    assert [term[2] for term in terms] == pytest.approx(np.roll(expected, 1), rel=1e-8)
    assert (terms[0][:2], terms[0][3]) == ((-1, "intercept"), len(y))
    error_map_df = housing.house_value_error_map(spark, filled_dir)
    cells = collect_by_key(error_map_df, "latitude_cell", "longitude_cell")
    assert sum(cell.district_count for cell in cells.values()) == len(y)
    for coords, cell in cells.items():
        in_cell = (np.floor(x[:, 6:]) == coords).all(axis=1)
        actual = y[in_cell]
        predicted = add_intercept(x[in_cell]) @ expected
        expected_metrics = (
            in_cell.sum(),
            actual.mean(),
            predicted.mean(),
            np.mean((actual - predicted) ** 2),
        )
        assert cell[2:] == pytest.approx(expected_metrics)


@pytest.mark.parametrize("count", [1, 2, 3, 200])
def test_fit_handles_constant_collinear_and_large_offset_features(spark, count):
    a, b, noise = np.random.default_rng(0).normal(size=(3, count))
    x = np.column_stack([a, 2 * a, np.full(count, 0.1), b + 1e7, a - b])
    y = a + b + noise
    df = spark.createDataFrame(zip(x.tolist(), y.tolist()), "x array<double>, y double")
    predicted = [
        row.prediction for row in fit_linear(df, "x", 5, "y").predict(df).collect()
    ]
    base_features = np.column_stack([a, b])
    assert predicted == pytest.approx(
        add_intercept(base_features) @ least_squares(base_features, y), abs=1e-6
    )


def test_approx_medians_are_within_rank_error_bound(spark, any_dir):
    features = np.array(
        [pad_features(row["features"], 8) for row in read_records(any_dir, "districts")]
    )
    actual = rows(housing.approx_district_medians(spark, any_dir))
    for column, (_, count, median) in zip(
        features.reshape(-1, 8).T, actual, strict=True
    ):
        values = column[np.isfinite(column)]
        assert count == len(values) and (median in values if count else median is None)
        assert (
            max((values < median).sum(), (values > median).sum()) <= 0.501 * count + 1
        )


def test_diagnosis_model_is_fit_on_training_split_only(spark, filled_dir, out_dir):
    ids, x, y = diagnosed_samples(filled_dir)
    result = collect_by_key(
        tumours.tumour_diagnosis_job(spark, filled_dir, out_dir), "sample_id"
    )
    assert set(result) == set(ids)
    is_test = np.array([result[sample_id].split == "test" for sample_id in ids])
    assert is_test.sum() == math.ceil(len(ids) / 4)
    expected = predict_probability(
        brute_force.fit_logistic_regression(x[~is_test], y[~is_test]), x
    )
    assert [result[sample_id].probability for sample_id in ids] == pytest.approx(
        expected, abs=1e-4
    )
    cells = read_output_rows(out_dir, "confusion_matrix")
    assert len(cells) == 4
    for true_label, predicted_label, count in map(dict.values, cells):
        assert (
            count
            == (
                is_test & (y == true_label) & ((expected > 0.5) == predicted_label)
            ).sum()
        )
    assert sum(
        cell["sample_count"] for cell in read_output_rows(out_dir, "scatter")
    ) == len(ids)
    assert len(read_output_rows(out_dir, "class_report")) == 5


def test_logistic_coefficients_minimize_objective(spark, filled_dir):
    _, x, y = diagnosed_samples(filled_dir)
    terms = rows(tumours.tumour_logistic_coefficients(spark, filled_dir))
    assert [term[0] for term in terms] == list(range(-1, 30))
    actual_loss = brute_force.logistic_objective(
        np.roll([term[2] for term in terms], -1), x, y
    )
    min_loss = brute_force.logistic_objective(
        brute_force.fit_logistic_regression(x, y), x, y
    )
    assert [terms[0][3], actual_loss] == pytest.approx([min_loss, min_loss], rel=1e-9)


def test_undiagnosed_samples_are_imputed_with_training_medians(spark, filled_dir):
    _, x, y = diagnosed_samples(filled_dir)
    undiagnosed = [
        row for row in read_records(filled_dir, "tumours") if row["diagnosis"] is None
    ]
    x_new = np.array([pad_features(row["features"], 30) for row in undiagnosed])
    missing = ~np.isfinite(x_new)
    expected = predict_probability(
        brute_force.fit_logistic_regression(x, y),
        np.where(missing, np.median(x, 0), x_new),
    )
    scores = collect_by_key(
        tumours.score_undiagnosed_tumours(spark, filled_dir), "sample_id"
    )
    assert len(scores) == len(undiagnosed)
    for sample, imputed_count, p in zip(
        undiagnosed, missing.sum(axis=1), expected, strict=True
    ):
        label = "benign" if p > 0.5 else "malignant"
        assert scores[sample["sample_id"]][1:] == (
            imputed_count,
            pytest.approx(p, abs=1e-4),
            label,
        )


@pytest.mark.parametrize("only", [0, 1])
def test_single_class_gives_constant_predictions_and_no_coefficients(
    spark, tmp_path, only
):
    samples = [(i, [float(i)] * 30, only if i else None) for i in range(6)]
    input_dir = write_tables(tmp_path, tumours=samples)
    assert {
        row[3:] for row in rows(tumours.tumour_diagnosis_job(spark, input_dir))
    } == {(only, only)}
    assert rows(tumours.tumour_logistic_coefficients(spark, input_dir)) == []
    assert rows(tumours.score_undiagnosed_tumours(spark, input_dir)) == []
