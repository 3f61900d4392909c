"""Test executor caching and work distribution during training and scoring."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import StorageLevel

from modelyard.functions import pixels
from modelyard.operators import images
from modelyard.session import create_local_df
from tests.support.awkward import at
from tests.support.comparison import rows
from tests.support.picture_files import random_pixels, encode_png
from tests.support.tables import write_tables

SIZES = [(1, 1), (6, 5), (100, 100), (7, 130), (150, 210)]
EXPECTED_CACHE_STATE = [(StorageLevel.DISK_ONLY, {(6, 5), (7, 100)})] * 2


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    files = [
        (
            f"{folder}/{width}",
            f"{i}.png",
            at(0),
            encode_png(random_pixels(height, width, seed=i)),
        )
        for folder in ("Train", "Test")
        for height, width in [(6, 5), (7, 130)]
        for i in range(5)
    ]
    return write_tables(
        tmp_path_factory.mktemp("pictures"), image_files=files, photo_files=files
    )


def test_downsampling_does_not_change_resize_output(spark):
    records = [
        (i, *size, random_pixels(*size).tobytes()) for i, size in enumerate(SIZES)
    ]
    original_df = create_local_df(
        spark, records, "no int, height int, width int, pixels binary"
    )
    downsampled_df = images.downsample_images(original_df)
    assert [row[1:3] for row in rows(downsampled_df)] == [
        (1, 1),
        (6, 5),
        (100, 100),
        (7, 100),
        (100, 100),
    ]
    assert rows(images.resize_images(downsampled_df)) == rows(
        images.resize_images(original_df)
    )


@pytest.mark.parametrize(
    "amounts",
    [
        (0, 0, 0, 0, 1, 1, False),
        (30, 0.2, -0.2, 0.2, 1.3, 0.7, True),
        (-17, -0.1, 0.2, 0, 0.8, 1.2, False),
    ],
)
def test_batch_augmentation_matches_per_image_augmentation(amounts):
    originals = [random_pixels(*size) for size in SIZES]
    batch = pixels.affine_transform_batch(originals, [amounts] * len(originals), 100)
    expected = [
        pixels.affine_transform(pixels.resize_nearest(image, 100, 100), *amounts) / 255
        for image in originals
    ]
    assert batch.dtype == np.float32 and np.abs(batch - expected).max() < 5e-5
