"""Test the image transform jobs against reference implementations of their formulas."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.operators import images
from modelyard.operators.splits import repeat_per_epoch
from modelyard.plans import pictures
from modelyard.sources.tables import read_table
from tests.support.brute_force import (
    checksum,
    nearest_100,
    remap,
    sample,
    rotate_offsets,
    valid_pictures,
)
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_records, read_output_rows


def bilinear_100(picture, row):
    y, x = np.indices((100, 100)) + 0.5
    return sample(
        picture, y * picture.shape[0] / 100 - 0.5, x * picture.shape[1] / 100 - 0.5
    )


def rescaled(picture, row):
    return picture / 255


def rotated(picture, row):
    return remap(picture, lambda y, x: rotate_offsets(y, x, row.degrees))


def shifted(picture, row):
    dy, dx = np.multiply(picture.shape[:2], [row.shift_y_pct, row.shift_x_pct]) / 100
    return remap(picture, lambda y, x: (y + dy, x + dx))


def sheared(picture, row):
    angle = math.radians(0.2)
    return remap(picture, lambda y, x: (y - x * math.sin(angle), x * math.cos(angle)))


def zoomed(picture, row):
    return remap(
        picture, lambda y, x: (y * row.zoom_y_pct / 100, x * row.zoom_x_pct / 100)
    )


def augmented(picture, row):
    def to_source_coords(y, x):
        shear = math.radians(row.shear_degrees)
        offset_y = (
            row.zoom_y * y
            - row.zoom_x * x * math.sin(shear)
            + row.shift_y * picture.shape[0]
        )
        offset_x = row.zoom_x * x * math.cos(shear) + row.shift_x * picture.shape[1]
        return rotate_offsets(offset_y, offset_x, row.degrees)

    return remap(picture, to_source_coords)[:, :: -1 if row.flipped else 1] / 255


# Maps each job to its reference implementation and the parameter sets it applies to every image.
TENSOR_JOBS = {
    pictures.resize_images_bilinear: (bilinear_100, [()]),
    pictures.rescale_pixels: (rescaled, [()]),
    pictures.rotate_images: (rotated, [(-30,), (30,)]),
    pictures.shift_images: (shifted, [(20, -20), (-20, 20)]),
    pictures.shear_images: (sheared, [()]),
    pictures.zoom_images: (zoomed, [(70, 130), (130, 70)]),
    pictures.augment_images: (augmented, [(1,), (2,)]),
}

BYTE_JOBS = {
    pictures.resize_images_nearest: nearest_100,
    pictures.flip_images: np.fliplr,
    pictures.swap_colour_channels: lambda picture: picture[..., [2, 1, 0]],
}


@pytest.fixture
def originals(any_dir):
    return valid_pictures(read_records(any_dir, "image_arrays"))


@pytest.mark.parametrize("job", TENSOR_JOBS, ids=lambda job: job.__name__)
def test_output_tensors_match_reference(spark, any_dir, out_dir, originals, job):
    reference_fn, param_sets = TENSOR_JOBS[job]
    summary_df = job(spark, any_dir, out_dir)
    key_cols = summary_df.columns[: 1 + len(param_sets[0])]
    assert rows(summary_df.select(key_cols)) == sorted(
        (image_id, *p) for image_id in originals for p in param_sets
    )
    output_by_key = {
        tuple(image[name] for name in key_cols): image
        for image in read_output_rows(out_dir, "images")
    }
    for row in summary_df.collect():
        expected, image = (
            reference_fn(originals[row.image_id], row),
            output_by_key[row[: len(key_cols)]],
        )
        assert (image["height"], image["width"], 3) == expected.shape
        assert np.allclose(
            np.frombuffer(image["tensor"], "<f4"), expected.ravel(), rtol=1e-6
        )
        assert image["pixel_mean"] == pytest.approx(expected.mean(), rel=1e-11)
        assert row.weighted_sum == pytest.approx(checksum(expected), rel=1e-11)


@pytest.mark.parametrize("job", BYTE_JOBS, ids=lambda job: job.__name__)
def test_byte_transforms_match_reference_exactly(spark, any_dir, originals, job):
    transformed = {
        image_id: BYTE_JOBS[job](image) for image_id, image in originals.items()
    }
    expected = [
        (image_id, *image.shape[:2], image.tobytes())
        for image_id, image in transformed.items()
    ]
    assert rows(job(spark, any_dir)) == sorted(expected)


def test_pooled_features_match_three_max_pooling_passes(spark, any_dir, originals):
    pooled = collect_by_key(pictures.image_pooled_features(spark, any_dir), "image_id")
    assert set(pooled) == set(originals)
    for image_id, image in originals.items():
        x = nearest_100(image)
        for size in (50, 25, 12):
            x = x[: 2 * size, : 2 * size].reshape(size, 2, size, 2, 3).max(axis=(1, 3))
        assert pooled[image_id].features == x.ravel().tolist()


def test_each_epoch_contains_all_labelled_images(spark, any_dir, originals):
    labelled_rows = [
        row
        for row in read_records(any_dir, "image_arrays")
        if row["class_name"] is not None
    ]
    batches_df = pictures.image_epoch_batches(spark, any_dir)
    expected = [
        (epoch, image_id)
        for epoch in range(1, 21)
        for image_id in sorted(valid_pictures(labelled_rows))
    ]
    assert rows(batches_df.select("epoch", "image_id")) == expected
    assert len(collect_by_key(batches_df, "epoch", "batch_no", "slot_no")) == len(
        expected
    )


def test_transforms_compose_on_bytes_and_tensors(spark, awkward_dir):
    source_df = images.filter_valid_images(
        read_table(spark, awkward_dir, "image_arrays")
    )
    transformed_df = images.warp_images(
        images.swap_channels(images.flip_images(source_df))
    )
    transformed_df = images.flip_images(
        images.swap_channels(transformed_df), col("image_id") != 1
    )
    expected = valid_pictures(read_records(awkward_dir, "image_arrays"))
    expected[1] = np.fliplr(expected[1])
    expected_tensors = [
        (image_id, image.astype("<f4").tobytes())
        for image_id, image in expected.items()
    ]
    assert rows(transformed_df.select("image_id", "tensor")) == expected_tensors


def test_augmentation_params_are_uniform_and_independent(spark):
    params_df = repeat_per_epoch(spark.range(10_000), 2).withColumns(
        images.Augmentation().draws("id")
    )
    params = np.array(rows(params_df), float)[:, 2:]
    low, high = np.array(
        [[-30, -0.2, -0.2, -0.2, 0.7, 0.7, 0], [30, 0.2, 0.2, 0.2, 1.3, 1.3, 1]]
    )
    normalized = (params - low) / (high - low)
    assert 0 <= normalized.min() and normalized.max() <= 1
    assert (
        np.abs(np.sort(normalized[:, :6].T) - np.linspace(0, 1, 20_000)).max() < 0.015
    )
    assert normalized[:, 6].mean() == pytest.approx(0.5, abs=0.015)
    both_epochs = normalized.reshape(10_000, 14)
    assert np.abs(np.corrcoef(both_epochs.T) - np.eye(14)).max() < 0.05
