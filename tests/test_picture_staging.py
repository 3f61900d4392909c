"""Test which image files are staged for decoding, and that staging preserves pixel values."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name

from modelyard.functions.pixels import build_png
from modelyard.session import create_local_df, with_settings
from modelyard.sources import pictures
from tests.support.comparison import rows
from tests.support.picture_files import encode_bmp, random_pixels, encode_png
from tests.support.tables import read_file_tree

FILES_SCHEMA = "folder string, file_name string, file_bytes binary"


@pytest.fixture
def copies(monkeypatch):
    """Capture the contents of the single-image files and sprite sheets staged for each scan."""
    staged_files = {"singles": [], "sheets": []}
    original_decode = pictures._decode_trays

    def decode_spy(spark, root, trays, as_rows):
        for kind, contents in staged_files.items():
            for staged_batch in trays:
                contents += read_file_tree(
                    Path(root.removeprefix("file:"), staged_batch.name, kind)
                ).values()
        return original_decode(spark, root, trays, as_rows)

    monkeypatch.setattr(pictures, "_decode_trays", decode_spy)
    return staged_files


def write_file_tree(root, files):
    for folder, name, content in files:
        (root / folder).mkdir(parents=True, exist_ok=True)
        (root / folder / name).write_bytes(content)
    return str(root)


def png_from_scanlines(scanlines, height, width, colour_type):
    return build_png(
        struct.pack(">IIBB3x", width, height, 8, colour_type), zlib.compress(scanlines)
    )


def top_down_bmp(image):
    content = encode_bmp(image[::-1])
    return content[:22] + struct.pack("<i", -len(image)) + content[26:]


def test_large_images_are_distributed_across_tasks(spark):
    sizes = [200] * 4 + [2] * 60
    files = [
        ("c", str(i), encode_png(random_pixels(size, size, seed=i)))
        for i, size in enumerate(sizes)
    ]
    with with_settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        decoded_df = pictures.decode_files(create_local_df(spark, files, FILES_SCHEMA))
    # Each decoding task writes its own file, so distinct files identify distinct tasks.
    assert (
        decoded_df.filter("width = 200").select(input_file_name()).distinct().count()
        == 4
    )


def test_small_files_in_directory_are_not_listed_individually(
    spark, tmp_path, copies, monkeypatch
):
    listed_paths = []
    original_load_files = pictures.load_files

    def load_files_spy(spark, source, paths, **options):
        listed_paths.extend(paths)
        return original_load_files(spark, source, paths, **options)

    monkeypatch.setattr(pictures, "load_files", load_files_spy)
    originals = {f"{i:04}": random_pixels(3, 2, seed=i) for i in range(1_000)} | {
        "large": random_pixels(200, 200)
    }
    root = write_file_tree(
        tmp_path, [("c", name, encode_png(image)) for name, image in originals.items()]
    )
    files_df = (
        pictures.read_folder_tree(spark, root)
        .coalesce(1)
        .sortWithinPartitions("file_name")
    )
    actual = rows(pictures.decode_files(files_df).select("file_name", "pixels"))
    assert actual == [(name, image.tobytes()) for name, image in originals.items()]
    assert len(listed_paths) < 300 and f"{root}/c/large" in listed_paths
    assert (len(copies["singles"]), len(copies["sheets"])) == (0, 1)
