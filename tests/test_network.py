import math

import numpy as np
import pytest
from modelyard.plans import pictures
from modelyard.streaming.pictures import stream_image_predictions
from tests.support import brute_force
from tests.support.awkward import IMAGE_ARRAYS
from tests.support.comparison import collect_by_key
from tests.support.tables import (
    read_records,
    read_output_rows,
    read_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def network_dir(tiny_dir, tmp_path_factory):
    sample_rows = [
        (-i, *row[1:]) for i, row in enumerate(read_tuples(tiny_dir, "image_arrays"))
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        image_arrays=IMAGE_ARRAYS + sample_rows,
        network_weights=read_tuples(tiny_dir, "network_weights")[::-1],
        codebook=[("produce", code, f"class {code}", None) for code in range(0, 12, 2)],
    )


@pytest.fixture(scope="module")
def weights(network_dir):
    return brute_force.weight_matrices(read_records(network_dir, "network_weights"))


@pytest.fixture(scope="module")
def originals(network_dir):
    return brute_force.valid_pictures(read_records(network_dir, "image_arrays"))


def test_features_match_reference_convolution(
    spark, network_dir, out_dir, weights, originals
):
    summaries = collect_by_key(
        pictures.network_image_features(spark, network_dir, out_dir), "image_id"
    )
    assert set(summaries) == set(originals)
    for row in read_output_rows(out_dir, "features"):
        expected = brute_force.block_features(originals[row["image_id"]], weights)
        expected_stats = (
            np.linalg.norm(expected),
            brute_force.checksum(np.abs(expected)),
        )
        assert np.allclose(row["features"], expected, rtol=1e-6)
        assert summaries[row["image_id"]][1:] == pytest.approx(
            expected_stats, rel=1e-10
        )


@pytest.mark.parametrize(
    "job", [pictures.network_image_predictions, stream_image_predictions]
)
def test_predictions_match_reference_network(
    spark, network_dir, weights, originals, job
):
    predictions = collect_by_key(job(spark, network_dir), "image_id")
    assert set(predictions) == set(originals)
    for image_id, image in originals.items():
        probabilities = brute_force.class_probabilities(image, weights)
        code = probabilities.argmax()
        confidence = pytest.approx(100 * probabilities.max(), rel=1e-10)
        assert predictions[image_id][1:] == (
            code,
            None if code % 2 else f"class {code}",
            confidence,
        )


# The corrupted weight rows are synthetic test data.
@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda unit: [], "norm2 is absent"),
        (lambda unit: [unit] if unit[1] else [], "norm2 must have the units 0 to 63"),
        (lambda unit: [(*unit[:2], unit[2][:3])], "norm2 must have 4 weights per unit"),
        (
            lambda unit: [(*unit[:2], [1.0, 0.0, math.nan, 1.0])],
            "norm2 has weights that are not",
        ),
        (
            lambda unit: [(*unit[:2], [1.0, 0.0, None, 1.0])],
            "norm2 has weights that are not",
        ),
    ],
)
def test_invalid_weights_raise_descriptive_error(
    spark, network_dir, tmp_path, damage, message
):
    units = [
        unit
        for unit in read_tuples(network_dir, "network_weights")
        if unit[0] != "dense1"
    ]
    corrupted = [
        row
        for unit in units
        for row in (damage(unit) if unit[0] == "norm2" else [unit])
    ]
    data_dir = write_tables(tmp_path, network_weights=corrupted)
    for job in (pictures.network_image_features, stream_image_predictions):
        with pytest.raises(ValueError, match=message):
            job(spark, data_dir)
