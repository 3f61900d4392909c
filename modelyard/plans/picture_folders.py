"""Jobs that list, decode and convert the image files in the ``Train`` and ``Test`` folders."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from modelyard.functions.paths import TEST_SET, TRAIN_SET
from modelyard.operators.conversion import (
    conversion_ledger,
    convert_files,
    convert_images,
    labelled_files,
    resume_conversion,
    scan_image_folder,
)
from modelyard.operators.encoding import build_class_index
from modelyard.operators.images import map_images
from modelyard.operators.rates import join_with_ratio
from modelyard.sources.folder_trees import FILE_KEY
from modelyard.sources.pictures import COMMON_FORMATS, decode_files
from modelyard.sources.tables import is_plain_folder, read_image_file_table, read_table
from modelyard.workspace import JobOutputs


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image files in the class folders with set, class and size, without decoding them."""
    if is_plain_folder(spark, data_dir, "image_files"):
        files = scan_image_folder(spark, f"{data_dir}/image_files")
    else:
        file_table = read_table(spark, data_dir, "image_files")
        files = labelled_files(
            file_table.withColumn("byte_count", length("file_bytes").cast("long"))
        )
    return files.select(*FILE_KEY, "set_name", "class_name", "suffix", "byte_count")


def image_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class index from the Train folder, and compare class sizes in Train and Test."""
    files = image_folder_scan(spark, data_dir)
    class_index = build_class_index(files.filter(col("set_name") == TRAIN_SET))
    test_counts = (
        files.filter(col("set_name") == TEST_SET).groupBy("class_name").count()
    )
    return join_with_ratio(
        test_counts, class_index, "class_name", "count", "class_size"
    ).select(
        "class_name",
        "class_code",
        coalesce("class_size", lit(0)).alias("train_files"),
        coalesce("count", lit(0)).alias("test_files"),
        col("ratio").alias("test_ratio"),
    )


def decode_image_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formats: Collection[str] = COMMON_FORMATS,
) -> DataFrame:
    """Decode every intact JPEG, PNG or BMP file into RGB pixels, skipping all other files.

    Writes the pixels to ``pictures``, and returns each image's format, size and pixel means.
    Use ``formats`` to add ``tiff`` or to exclude a format.
    """
    out = JobOutputs(spark, out_dir, "decode-image-files")
    decoded = decode_files(
        read_image_file_table(spark, data_dir), out.path("pictures"), formats
    )
    means_schema = (
        "red_mean double, green_mean double, blue_mean double, top_mean double"
    )
    return map_images(decoded, partial(map, _compute_pixel_means), means_schema)


def convert_images_to_png(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formats: Collection[str] = COMMON_FORMATS,
) -> DataFrame:
    """Convert the Train and Test folders to PNG, and return the conversion status of every file.

    Reads ``image_files``, either a directory tree or a table of files, and writes ``png/Train_png``
    and ``png/Test_png``. Also writes the statuses to ``manifest``. An image whose format is not in
    ``formats`` (JPEG, PNG and BMP by default) is reported as unreadable.
    """
    out = JobOutputs(spark, out_dir, "convert-images-to-png")
    target_dir = out.path("png")
    manifest_path = out.path("manifest")
    if is_plain_folder(spark, data_dir, "image_files"):
        return convert_images(
            spark, f"{data_dir}/image_files", target_dir, manifest_path, formats
        )
    listing = read_table(spark, data_dir, "image_files")
    return convert_files(
        read_image_file_table(spark, data_dir),
        listing,
        target_dir,
        manifest_path,
        formats,
    )


def update_png_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formats: Collection[str] = COMMON_FORMATS,
) -> DataFrame:
    """Incrementally convert only the images whose PNG in ``out_dir`` is missing or stale.

    Maintains ``png`` and the ``ledger`` of completed files, and reports whether each PNG was kept,
    replaced or added. A run with additional ``formats`` converts files that earlier runs skipped.
    """
    out = JobOutputs(spark, out_dir, "update-png-folders")
    ledger = conversion_ledger(spark, out.path("ledger"))
    return resume_conversion(
        read_image_file_table(spark, data_dir), out.path("png"), ledger, formats
    )


def _compute_pixel_means(picture: np.ndarray) -> tuple[float, ...]:
    return *(picture[:, :, channel].mean() for channel in range(3)), picture[0].mean()
