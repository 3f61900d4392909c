"""Test that Parquet row groups of pixel data fit in task memory, regardless of image count."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from modelyard.functions.pixels import encode_png
from modelyard.session import create_local_df, with_settings
from modelyard.sources.pictures import decode_files
from tests.support.picture_files import random_pixels

MAX_BYTES = 6 * 2**20


def decode_in_single_task(spark, images):
    files = [("Inbox", str(i), encode_png(image)) for i, image in enumerate(images)]
    files_df = create_local_df(
        spark, files, "folder string, file_name string, file_bytes binary"
    )
    with with_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        decoded_df = decode_files(files_df)
    actual = {
        int(row.file_name): row.pixels
        for row in decoded_df.filter("pixels IS NOT NULL").collect()
    }
    assert actual == {i: image.tobytes() for i, image in enumerate(images)}
    return decoded_df


def row_groups(df):
    files = [pq.ParquetFile(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
    return [(file, i) for file in files for i in range(file.num_row_groups)]


def row_group_pixel_bytes(df):
    groups = (
        file.read_row_group(i)["pixels"].to_pylist() for file, i in row_groups(df)
    )
    return [sum(map(len, pixels)) for pixels in groups]


@pytest.mark.parametrize("distinct", [400, 3])
def test_row_group_size_is_bounded_for_many_images(spark, distinct):
    decoded_df = decode_in_single_task(
        spark, [random_pixels(100, 100, seed=i % distinct) for i in range(400)]
    )
    assert max(row_group_pixel_bytes(decoded_df)) <= MAX_BYTES


def test_row_group_size_is_bounded_for_large_images(spark):
    decoded_df = decode_in_single_task(
        spark, [random_pixels(600, 800, seed=i) for i in range(8)]
    )
    assert max(row_group_pixel_bytes(decoded_df)) <= MAX_BYTES


def test_pixels_column_has_no_min_max_statistics(spark):
    decoded_df = decode_in_single_task(
        spark, [random_pixels(4, 4, seed=i) for i in range(3)]
    )
    column_index = decoded_df.columns.index("pixels")
    column_chunks = [
        file.metadata.row_group(i).column(column_index)
        for file, i in row_groups(decoded_df)
    ]
    assert column_chunks and not any(chunk.is_stats_set for chunk in column_chunks)
