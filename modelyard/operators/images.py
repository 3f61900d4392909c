"""Shuffle-free transforms for DataFrames with one image per row.

An image consists of ``height``, ``width`` and its values in row, column, RGB channel order, in one
of two binary columns: ``pixels`` (unsigned bytes) or ``tensor`` (little-endian float32). Transforms
that output a tensor also add ``pixel_min``, ``pixel_mean``, ``pixel_max`` and ``weighted_sum``,
computed before the cast to float32. ``weighted_sum`` weights each value by its 1-based position,
which makes it an order-sensitive checksum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from modelyard.functions import pixels
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.tasks import Batches, map_batches

INPUT_SIZE = 100
MAX_PIXEL_VALUE = 255.0
WARP_PARAMETERS = (
    "degrees",
    "shift_y",
    "shift_x",
    "shear_degrees",
    "zoom_y",
    "zoom_x",
    "flipped",
)

# Limit how much a task processes at once, since the output can be far larger than the input.
IMAGES_PER_CHUNK = 64
BYTES_PER_CHUNK = 4 * 2**20

_PIXEL_COLUMNS = "height int, width int, pixels binary"
_TENSOR_COLUMNS = (
    "height int, width int, tensor binary, "
    "pixel_min double, pixel_mean double, pixel_max double, weighted_sum double"
)

ColumnOrFloat = Column | float


@dataclass(frozen=True)
class Augmentation:
    """Symmetric ranges and flip probability for random augmentation of training images."""

    rotation_degrees: float = 30.0
    shift: float = 0.2
    shear_degrees: float = 0.2
    zoom: float = 0.3
    flip_chance: float = 0.5

    def draws(self, key: str, seed: int = DEFAULT_SEED) -> dict[str, Column]:
        """Sample ``WARP_PARAMETERS`` deterministically from the seed, row key and ``epoch``."""
        ranges = {
            "degrees": (-self.rotation_degrees, self.rotation_degrees),
            "shift_y": (-self.shift, self.shift),
            "shift_x": (-self.shift, self.shift),
            "shear_degrees": (-self.shear_degrees, self.shear_degrees),
            "zoom_y": (1 - self.zoom, 1 + self.zoom),
            "zoom_x": (1 - self.zoom, 1 + self.zoom),
            "flipped": (0.0, 1.0),
        }
        params = {
            name: uniform(low, high, seed, key, "epoch", lit(name))
            for name, (low, high) in ranges.items()
        }
        return params | {"flipped": params["flipped"] < self.flip_chance}


def filter_valid_images(df: DataFrame) -> DataFrame:
    """Keep rows with positive dimensions and exactly three bytes per pixel."""
    pixel_count = col("height").cast("bigint") * col("width")
    has_valid_size = (col("height") > 0) & (col("width") > 0)
    return df.where(has_valid_size & (F.length("pixels") / 3 == pixel_count))


def images_from_batch(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Return the images in an Arrow batch as read-only arrays of shape (height, width, 3)."""
    column, dtype = (
        ("pixels", np.uint8) if "pixels" in batch.column_names else ("tensor", "<f4")
    )
    sizes = zip(batch["height"].to_pylist(), batch["width"].to_pylist(), strict=True)
    return [
        np.frombuffer(values.as_buffer(), dtype).reshape(*size, 3)
        for values, size in zip(batch[column], sizes, strict=True)
    ]


def map_images(
    df: DataFrame,
    func: Callable[..., Iterator[tuple]],
    output_ddl: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's image with the columns in ``output_ddl``; other columns pass through.

    ``func`` receives a chunk of images and a list of values for each column in ``arg_cols``. It
    yields one output tuple per image.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = [to_arrow_type(field.dataType) for field in output_schema]
    passthrough_schema = df.drop("pixels", "tensor", *output_schema.names).schema

    def process_batches(batches: Batches) -> Batches:
        for chunk in _iter_chunks(batches):
            rows = func(
                images_from_batch(chunk),
                *(chunk[name].to_pylist() for name in arg_cols),
            )
            results = map(pa.array, zip(*rows, strict=True), output_types)
            columns = [*chunk.select(passthrough_schema.names).columns, *results]
            yield pa.record_batch(
                columns, passthrough_schema.names + output_schema.names
            )

    return map_batches(
        df,
        process_batches,
        StructType(passthrough_schema.fields + output_schema.fields),
    )


def resize_images(
    df: DataFrame,
    height: int = INPUT_SIZE,
    width: int = INPUT_SIZE,
    method: str = "nearest",
) -> DataFrame:
    """Resize with ``nearest`` or ``bilinear`` (tensor output) interpolation, ignoring aspect ratio."""
    if method == "nearest":
        return _rearrange_pixels(
            df, partial(pixels.resize_nearest, height=height, width=width)
        )
    if method == "bilinear":
        return _transform_to_tensors(
            df, partial(pixels.resize_bilinear, height=height, width=width)
        )
    raise ValueError(f"method must be 'nearest' or 'bilinear', not {method!r}")


def downsample_images(df: DataFrame, size: int = INPUT_SIZE) -> DataFrame:
    """Downsample each dimension to at most ``size`` with nearest-neighbor interpolation.

    Images are never upsampled. A later nearest-neighbor resize to ``size`` x ``size`` gives exactly
    the same result as resizing the original.
    """

    def downsample(image: np.ndarray) -> np.ndarray:
        return pixels.resize_nearest(
            image, *(min(length, size) for length in image.shape[:2])
        )

    return _rearrange_pixels(df, downsample)


def rescale_pixels(df: DataFrame, max_value: float = MAX_PIXEL_VALUE) -> DataFrame:
    """Divide all pixel values by ``max_value``, producing a tensor."""
    return _transform_to_tensors(df, lambda image: image / max_value)


def swap_channels(df: DataFrame) -> DataFrame:
    """Swap the red and blue channels to convert between RGB and BGR."""
    return _rearrange_pixels(df, lambda image: image[:, :, ::-1])


def flip_images(df: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Flip images horizontally where ``condition`` is true."""
    flagged_df = df.withColumn("_flip", lit(condition))
    flipped_df = _rearrange_pixels(
        flagged_df, lambda image, flip: image[:, :: -1 if flip else 1], ["_flip"]
    )
    return flipped_df.drop("_flip")


def rotate_images(df: DataFrame, degrees: ColumnOrFloat) -> DataFrame:
    return warp_images(df, degrees=degrees)


def shift_images(
    df: DataFrame, shift_y: ColumnOrFloat, shift_x: ColumnOrFloat
) -> DataFrame:
    return warp_images(df, shift_y=shift_y, shift_x=shift_x)


def shear_images(df: DataFrame, degrees: ColumnOrFloat) -> DataFrame:
    return warp_images(df, shear_degrees=degrees)


def zoom_images(
    df: DataFrame, zoom_y: ColumnOrFloat, zoom_x: ColumnOrFloat
) -> DataFrame:
    return warp_images(df, zoom_y=zoom_y, zoom_x=zoom_x)


def warp_images(df: DataFrame, **parameters: ColumnOrFloat) -> DataFrame:
    """Apply ``pixels.affine_transform``, producing a tensor. Parameters are constants or columns."""
    columns = {f"_{name}": lit(value) for name, value in parameters.items()}
    names = list(parameters)

    def warp(image: np.ndarray, *values: float) -> np.ndarray:
        return pixels.affine_transform(image, **dict(zip(names, values, strict=True)))

    return _transform_to_tensors(df.withColumns(columns), warp, list(columns)).drop(
        *columns
    )


def augment_images(
    df: DataFrame,
    key: str,
    augmentation: Augmentation = Augmentation(),
    seed: int = DEFAULT_SEED,
    size: int | None = None,
) -> DataFrame:
    """Apply a random affine transform per image and ``epoch``, producing a tensor scaled to 0-1.

    The sampled parameters are added as columns. If ``size`` is set, images are first resized to
    ``size`` x ``size`` in the same pass.
    """

    def augment(image: np.ndarray, *params: float) -> np.ndarray:
        resized = pixels.resize_nearest(image, size, size) if size else image
        return pixels.affine_transform(resized, *params) / MAX_PIXEL_VALUE

    return _transform_to_tensors(
        df.withColumns(augmentation.draws(key, seed)), augment, WARP_PARAMETERS
    )


def extract_image_features(df: DataFrame, pool_size: int = 8) -> DataFrame:
    """Resize, max-pool and flatten uint8 images into a ``features`` array."""

    def extract_features(image: np.ndarray) -> tuple[np.ndarray]:
        resized = pixels.resize_nearest(image, INPUT_SIZE, INPUT_SIZE)
        return (pixels.max_pool(resized, pool_size).ravel().astype(np.int32),)

    return map_images(df, partial(map, extract_features), "features array<int>")


def _rearrange_pixels(
    df: DataFrame, transform: Callable, arg_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply a transform that only rearranges values, preserving the input dtype."""
    if "tensor" in df.columns:
        return _transform_to_tensors(df, transform, arg_cols)

    def to_row(*inputs) -> tuple:
        image = transform(*inputs)
        return *image.shape[:2], image.tobytes()

    return map_images(df, partial(map, to_row), _PIXEL_COLUMNS, arg_cols)


def _transform_to_tensors(
    df: DataFrame, transform: Callable, arg_cols: Sequence[str] = ()
) -> DataFrame:
    def to_row(*inputs) -> tuple:
        image = transform(*inputs)
        values = np.asarray(image, np.float64).ravel()
        weighted_sum = values @ np.arange(1.0, values.size + 1)
        summary = values.min(), values.mean(), values.max(), weighted_sum
        return *image.shape[:2], values.astype("<f4").tobytes(), *summary

    return map_images(df, partial(map, to_row), _TENSOR_COLUMNS, arg_cols)


def _iter_chunks(batches: Batches) -> Batches:
    for batch in batches:
        max_rows = BYTES_PER_CHUNK * batch.num_rows // max(batch.nbytes, 1)
        chunk_size = max(1, min(IMAGES_PER_CHUNK, max_rows))
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)
