"""Operations on images stored as NumPy arrays of shape (height, width, 3)."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Sequence

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
UPRIGHT = 1

# An affine transform is fully determined by the source coordinates of these three pixels.
_UNIT_STEPS = ((0, 0), (1, 0), (0, 1))


def apply_exif_orientation(picture: np.ndarray, orientation: int) -> np.ndarray:
    """Rotate or flip an image upright according to its TIFF or Exif ``orientation`` (1 to 8)."""
    oriented = picture.swapaxes(0, 1) if orientation in (5, 6, 7, 8) else picture
    oriented = oriented[::-1] if orientation in (3, 4, 7, 8) else oriented
    return oriented[:, ::-1] if orientation in (2, 3, 6, 7) else oriented


def resize_nearest(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using nearest-neighbour interpolation, sampling at pixel centres."""
    rows = (2 * np.arange(height) + 1) * picture.shape[0] // (2 * height)
    columns = (2 * np.arange(width) + 1) * picture.shape[1] // (2 * width)
    return picture.take(columns, axis=1).take(rows, axis=0)


def resize_bilinear(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using bilinear interpolation, sampling at pixel centres."""
    rows = (np.arange(height) + 0.5) * picture.shape[0] / height - 0.5
    columns = (np.arange(width) + 0.5) * picture.shape[1] / width - 0.5
    return _bilinear_sample(picture, rows[:, None], columns[None, :])


def affine_transform(
    picture: np.ndarray,
    degrees: float = 0.0,
    shift_y: float = 0.0,
    shift_x: float = 0.0,
    shear_degrees: float = 0.0,
    zoom_y: float = 1.0,
    zoom_x: float = 1.0,
    flipped: bool = False,
) -> np.ndarray:
    """Rotate, shift, shear, zoom and flip an image about its centre in a single resampling pass.

    The parameters define the inverse mapping (output to source), so a zoom above 1 shrinks the content.
    Shifts are fractions of the image height and width.
    """
    height, width = picture.shape[:2]
    params = degrees, shift_y, shift_x, shear_degrees, zoom_y, zoom_x, flipped
    grid = np.arange(height)[:, None], np.arange(width)[None, :]
    return _bilinear_sample(picture, *_source_coordinates(*grid, height, width, params))


def affine_transform_batch(
    pictures: Sequence[np.ndarray], batch_params: Sequence[Sequence[float]], size: int
) -> np.ndarray:
    """Resize uint8 images to a square (nearest neighbour), transform them and normalize to [0, 1].

    ``batch_params`` holds the full set of :func:`affine_transform` parameters for each image. The batch is
    computed in float32, the precision used for training, and each RGB pixel is read as one packed integer.
    """
    planes = np.empty((len(pictures), 3, size**2), np.float32)
    grid = np.ones((3, size**2), np.float32)
    grid[:2] = np.indices((size, size), np.float32).reshape(2, -1)
    masks = np.int32([[0xFF], [0xFF00], [0xFF0000]])
    scales = np.float32(1 / masks)
    strides = np.float32([size + 1, 1])
    # Pad with one extra row and column, which always have interpolation weight 0.
    centres = 2 * np.arange(size + 1).clip(max=size - 1) + 1
    packed = np.empty(size**2, np.int32)
    corners = np.empty((4, 3, size**2), np.float32)
    for picture, params, output in zip(pictures, batch_params, planes, strict=True):
        height, width = picture.shape[:2]
        pixels = np.ndarray(
            (height, width), "<i4", picture.tobytes() + b"\0", strides=(3 * width, 3)
        )
        pixels = pixels.take(centres * width // (2 * size), axis=1).take(
            centres * height // (2 * size), axis=0
        )
        origin, unit_y, unit_x = np.array(
            [_source_coordinates(*point, size, size, params) for point in _UNIT_STEPS]
        )
        src_coords = np.float32([unit_y - origin, unit_x - origin, origin]).T @ grid
        floor_coords = np.floor(src_coords.clip(0, size - 1, out=src_coords))
        frac_y, frac_x = np.subtract(src_coords, floor_coords, out=src_coords)
        top_left = (strides @ floor_coords).astype(np.int32).astype(np.intp)
        for offset, corner in zip((0, size + 1, 1, size + 2), corners, strict=True):
            pixels.ravel()[offset:].take(top_left, out=packed, mode="wrap")
            corner[:] = packed & masks
        upper, lower = _lerp(corners[:2], corners[2:], frac_x)
        np.multiply(_lerp(upper, lower, frac_y), scales, out=output)
    return planes.reshape(-1, 3, size, size).transpose(0, 2, 3, 1)


def max_pool(picture: np.ndarray, pool_size: int) -> np.ndarray:
    """Max-pool each channel over square blocks, cropping rows and columns that do not fill a block."""
    rows = picture.shape[0] // pool_size
    columns = picture.shape[1] // pool_size
    cropped = picture[: rows * pool_size, : columns * pool_size]
    return (
        cropped.reshape(rows, pool_size, columns, pool_size, 3).max(axis=1).max(axis=2)
    )


def encode_png(picture: np.ndarray) -> bytes:
    """Losslessly encode an image as an 8-bit RGB PNG."""
    height, width = picture.shape[:2]
    rows = picture.reshape(height, width * 3)
    # Each scanline starts with its filter type; type 2 (Up) stores the difference from the previous one.
    scanlines = np.full((height, 1 + width * 3), 2, np.uint8)
    scanlines[:, 1:] = rows
    scanlines[1:, 1:] -= rows[:-1]
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return build_png(header, zlib.compress(scanlines.tobytes(), 3))


def build_png(header: bytes, compressed_scanlines: bytes) -> bytes:
    chunks = (b"IHDR" + header, b"IDAT" + compressed_scanlines, b"IEND")
    return PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _source_coordinates(
    row: np.ndarray | int,
    column: np.ndarray | int,
    height: int,
    width: int,
    params: Sequence[float],
) -> tuple:
    """Map an output pixel of :func:`affine_transform` to its fractional source row and column."""
    degrees, shift_y, shift_x, shear_degrees, zoom_y, zoom_x, flipped = params
    centre_y = (height - 1) / 2
    centre_x = (width - 1) / 2
    angle = math.radians(degrees)
    shear = math.radians(shear_degrees)
    y = (row - centre_y) * zoom_y
    x = (column - centre_x) * (-zoom_x if flipped else zoom_x)
    sheared_y = y + (shift_y * height - x * math.sin(shear))
    sheared_x = x * math.cos(shear) + shift_x * width
    rows = sheared_y * math.cos(angle) + (centre_y - sheared_x * math.sin(angle))
    columns = sheared_y * math.sin(angle) + (centre_x + sheared_x * math.cos(angle))
    return rows, columns


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Linearly interpolate from ``start`` to ``end`` by ``weight``, overwriting ``end`` with the result."""
    end -= start
    end *= weight
    end += start
    return end


def _bilinear_sample(
    picture: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sample an image at fractional coordinates with bilinear interpolation, clamping to the edges."""
    height, width = picture.shape[:2]
    rows = rows.clip(0, height - 1)
    columns = columns.clip(0, width - 1)
    top = rows.astype(np.intp)
    left = columns.astype(np.intp)
    frac_y, frac_x = rows - top, columns - left
    # One plane per channel, padded with an extra row and column that always have interpolation weight 0.
    planes = np.zeros((3, height + 1, width + 1))
    planes[:, :height, :width] = picture.transpose(2, 0, 1)
    top_left = top * (width + 1) + left
    sampled = np.empty((*top_left.shape, 3))
    for channel, plane in enumerate(planes.reshape(3, -1)):
        upper = plane.take(top_left)
        lower = plane[width + 1 :].take(top_left)
        upper += (plane[1:].take(top_left) - upper) * frac_x
        lower += (plane[width + 2 :].take(top_left) - lower) * frac_x
        sampled[..., channel] = upper + (lower - upper) * frac_y
    return sampled
