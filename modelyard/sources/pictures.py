"""Decode JPEG, PNG, BMP and TIFF files with Spark's image source.

That source reads only from a file system, cannot open every file name, pads a truncated JPEG with grey,
misreads 16-bit samples and applies colour profiles, so tasks validate each file first. A complete image
that needs no preprocessing and has a supported path is decoded in place. The others are copied to a
*staging batch* in the shared folder: small images are packed into sprite sheets (see ``sheets``), and
the rest are staged individually under safe names that encode the original ones, which avoids a join on
the pixel data. The driver has to list every file in a scan, so when a task has many small images, those
with supported paths are packed into sheets too.

Large datasets are processed in waves of partitions. Tasks stage, decode and clean up each wave before
the next begins, so staging storage never exceeds one wave.
"""

from __future__ import annotations

import base64
import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from modelyard.filesystem import Folder
from modelyard.functions.pixels import UPRIGHT, apply_exif_orientation
from modelyard.session import create_local_df, with_settings
from modelyard.sources.folder_trees import FILE_KEY, read_folder_tree
from modelyard.sources.picture_formats import WholePicture, whole_picture
from modelyard.sources.scans import FILES_PER_SCAN, load_files, uri_to_path
from modelyard.sources.sheets import (
    SmallPicture,
    cut_sheet,
    deal_to_sheets,
    files_of_sheet,
    sheet_file,
)
from modelyard.sources.tiff import DeepLayout
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import new_scratch_path, create_scratch_table, store

DECODED_SCHEMA = "folder string, file_name string, image_format string, height int, width int, pixels binary"

# Write options for any table with ``pixels``. A task holds a whole row group and decompresses thousands of
# rows at once regardless of their size. Row groups are limited by compressed size: Snappy compresses pixels
# about 20x at most, while other codecs or dictionary encoding of repeated images could fit gigabytes in one.
PIXEL_TABLE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 4 * 2**20,
    "parquet.enable.dictionary#pixels": False,
    # By default, the writer buffers 100 to 10,000 rows between size checks, even for large photos.
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    # Column statistics would retain the min and max image of every row group until the file is closed.
    "parquet.column.statistics.enabled#pixels": False,
}

COMMON_FORMATS = ("jpeg", "png", "bmp")
ALL_FORMATS = (*COMMON_FORMATS, "tiff")

PARTITIONS_PER_CORE_PER_WAVE = 2
# Once a staging batch has this many in-place files, only images that cannot share a sheet are added to them.
IN_PLACE_FILE_THRESHOLD = 256

_STAGING_BATCH_SCHEMA = (
    "to_sink boolean, singles bigint, sheets bigint, in_place bigint, name string"
)
_IN_PLACE_MANIFEST = "in-place.json"
_SINK_PREFIX = "sink-"
_MAX_SEGMENT_LENGTH = 200
# Opening an image costs about as much as decoding this many bytes, so this value lets Spark balance its
# tasks. With the default, it would start one task for every 32 files, however small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 8 * 2**10}

Sink = Callable[[str, str, np.ndarray], None]


@dataclass
class _StagingBatch:
    """Images staged by one task. The name is random, so a failed task's partial output is never read."""

    to_sink: bool
    singles: int = 0
    sheets: int = 0
    in_place: list[tuple] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.name = _SINK_PREFIX * self.to_sink + uuid.uuid4().hex


def decode_images(
    spark: SparkSession, root: str, formats: Collection[str] = COMMON_FORMATS
) -> DataFrame:
    """Decode every readable image under ``root``; see ``decode_files``."""
    return decode_files(read_folder_tree(spark, root), formats=formats)


def decode_files(
    files: DataFrame,
    table: str | None = None,
    formats: Collection[str] = COMMON_FORMATS,
    sink: Sink | None = None,
) -> DataFrame:
    """Decode ``(folder, file_name, file_bytes)`` rows to RGB pixels and write them to ``table``.

    The format is detected from the content, not the name. Greyscale and palette images are expanded,
    alpha is dropped and 16-bit values keep their high byte. No gamma or colour profile is applied.
    Orientation tags are applied. Trailing data in a JPEG and additional pages in a TIFF are ignored.
    Files that are not a complete image in one of ``formats`` are dropped.
    Rows from ``read_folder_tree`` carry their source path in ``scan_path`` and are decoded in place.

    With a ``sink``, rows also need a ``to_sink`` flag. For each flagged image, the decoding task passes its
    folder, name and pixels to the sink (again if it is retried) and writes null pixels to the table.
    """
    if unknown_formats := set(formats) - set(ALL_FORMATS):
        raise ValueError(
            f"Unknown picture formats {sorted(unknown_formats)}; choose from {ALL_FORMATS}"
        )
    spark = files.sparkSession
    if table is None:
        decode_into = partial(decode_files, files, formats=formats, sink=sink)
        return create_scratch_table(spark, "decoded-pictures", decode_into)
    mode = "overwrite"
    flagged_df = files.withColumn(
        "to_sink", col("to_sink").eqNullSafe(True) if sink else lit(False)
    )
    for decoded_df in _iter_decoded_scans(flagged_df, formats, sink):
        with with_settings(spark, _SMALL_FILE_SETTINGS):
            decoded_df.write.options(**PIXEL_TABLE_OPTIONS).parquet(table, mode)
        mode = "append"
    if mode == "overwrite":
        return store(create_local_df(spark, [], DECODED_SCHEMA), table)
    return spark.read.schema(DECODED_SCHEMA).parquet(table)


def _iter_decoded_scans(
    files: DataFrame, formats: Collection[str], sink: Sink | None
) -> Iterator[DataFrame]:
    """Yield decoded images one scan at a time. A scan's staged files are deleted when the next is requested."""
    spark = files.sparkSession
    root = new_scratch_path(spark, "picture-files")
    staging = Folder(root)
    for staging_batches in _iter_staged_scans(files, staging, formats):
        # If a corrupt image makes a sheet undecodable, the sheet's images are restaged here individually.
        fallbacks = {
            to_sink: _StagingBatch(to_sink, singles=1) for to_sink in (True, False)
        }
        to_rgb_batches = partial(_to_rgb_batches, staging, fallbacks, sink)
        yield _decode_trays(spark, root, staging_batches, to_rgb_batches)
        if used_fallbacks := [
            fallback for fallback in fallbacks.values() if staging.exists(fallback.name)
        ]:
            yield _decode_trays(spark, root, used_fallbacks, to_rgb_batches)
        names = [
            staging_batch.name for staging_batch in (*staging_batches, *used_fallbacks)
        ]
        indices_df = spark.range(len(names), numPartitions=len(names))
        map_batches(
            indices_df,
            partial(_delete_staging_batches, staging, names),
            indices_df.schema,
        ).collect()


def _iter_staged_scans(
    files: DataFrame, staging: Folder, formats: Collection[str]
) -> Iterator[Sequence[Row]]:
    """Stage one wave of partitions at a time and yield its staging batches in scan-sized groups."""
    contents_df = files.select(
        *FILE_KEY, "file_bytes", "to_sink", *{"scan_path"}.intersection(files.columns)
    )
    staged_df = map_batches(
        contents_df, partial(_stage_partition, staging, formats), _STAGING_BATCH_SCHEMA
    )
    for staging_batches in filter(None, _collect_in_waves(staged_df)):
        max_file_count = max(
            batch.singles + batch.sheets + batch.in_place for batch in staging_batches
        )
        yield from batched(staging_batches, max(1, FILES_PER_SCAN // max_file_count))


def _collect_in_waves(trays: DataFrame) -> Iterable[list[Row]]:
    """Collect each task's one or two summary rows in waves. Only an RDD can run a subset of partitions."""
    sc = trays.sparkSession.sparkContext
    wave_size = PARTITIONS_PER_CORE_PER_WAVE * sc.defaultParallelism
    num_partitions = trays.rdd.getNumPartitions()
    if num_partitions <= wave_size:
        return [trays.collect()]
    return (
        sc.runJob(trays.rdd, list, list(wave))
        for wave in batched(range(num_partitions), wave_size)
    )


def _stage_partition(
    staging: Folder, formats: Collection[str], batches: Batches
) -> Batches:
    """Stage a partition's sink and non-sink images separately; yield staging batch names and counts."""
    staging_batches = _StagingBatch(to_sink=True), _StagingBatch(to_sink=False)
    for record_batch in batches:
        files = record_batch.to_pylist()
        for batch in staging_batches:
            _fill_staging_batch(
                staging,
                batch,
                formats,
                (file for file in files if file["to_sink"] == batch.to_sink),
            )
    for batch in staging_batches:
        if batch.in_place:
            staging.write_json(f"{batch.name}/{_IN_PLACE_MANIFEST}", batch.in_place)
        if batch.singles or batch.sheets or batch.in_place:
            yield pa.RecordBatch.from_pylist(
                [vars(batch) | {"in_place": len(batch.in_place)}]
            )


def _fill_staging_batch(
    staging: Folder,
    batch: _StagingBatch,
    formats: Collection[str],
    files: Iterable[dict],
) -> None:
    small_images, in_place_entries = [], {}
    for file in files:
        key, image = (file["folder"], file["file_name"]), whole_picture(
            file["file_bytes"] or b""
        )
        if image is None or image.image_format not in formats:
            continue
        suffix = f"/{posixpath.join(*key)}"
        path = file.get("scan_path") or ""
        if path.endswith(suffix) and image.content == file["file_bytes"]:
            in_place_entries[key] = (
                image.image_format,
                suffix.count("/"),
                image.orientation,
                path,
            )
        if key in in_place_entries and (
            len(batch.in_place) < IN_PLACE_FILE_THRESHOLD or not image.plain_shape
        ):
            batch.in_place.append(in_place_entries[key])
        elif image.plain_shape:
            metadata = *key, *image.plain_shape, image.image_format, image.orientation
            small_images.append(SmallPicture(*metadata, image.content))
        else:
            _stage_single_image(staging, batch.name, key, image)
            batch.singles += 1
    for tiles in deal_to_sheets(small_images):
        if sheet := sheet_file(tiles):
            staging.write_in_place(f"{batch.name}/sheets/{batch.sheets}", sheet)
            staging.write_json(
                f"{batch.name}/captions/{batch.sheets}", [image[:-1] for image in tiles]
            )
            batch.sheets += 1
        else:
            batch.in_place += [
                in_place_entries[image[:2]]
                for image in tiles
                if image[:2] in in_place_entries
            ]
            images_to_copy = [
                image for image in tiles if image[:2] not in in_place_entries
            ]
            _stage_images_individually(staging, batch.name, images_to_copy)
            batch.singles += len(images_to_copy)


def _stage_single_image(
    staging: Folder, batch_name: str, name: Sequence[str], image: WholePicture
) -> None:
    """Stage an image with its metadata encoded in the path: ``@`` starts it and ``~`` marks a continuation."""
    metadata = [*name, image.image_format, image.orientation, image.deep_layout]
    encoded = (
        base64.urlsafe_b64encode(json.dumps(metadata, ensure_ascii=False).encode())
        .decode()
        .rstrip("=")
    )
    segments = (
        encoded[i : i + _MAX_SEGMENT_LENGTH]
        for i in range(0, len(encoded), _MAX_SEGMENT_LENGTH)
    )
    staging.write(f"{batch_name}/singles/@{'/~'.join(segments)}", image.content)


def _stage_images_individually(
    staging: Folder, batch_name: str, lot: Sequence[SmallPicture]
) -> None:
    for tile in lot:
        image = WholePicture(
            tile.image_format, tile.content, orientation=tile.orientation
        )
        _stage_single_image(staging, batch_name, (tile.folder, tile.file_name), image)


def _decode_path_metadata(origin: str) -> list:
    return json.loads(
        base64.urlsafe_b64decode(origin.rpartition("@")[2].replace("/~", "") + "==")
    )


def _delete_staging_batches(
    staging: Folder, trays: list[str], batches: Batches
) -> Batches:
    for batch in batches:
        for index in batch["id"].to_pylist():
            staging.filesystem.delete_dir(f"{staging.root}/{trays[index]}")
        yield batch


def _decode_trays(
    spark: SparkSession,
    root: str,
    trays: Sequence[Row | _StagingBatch],
    as_rows: Callable[[Batches], Batches],
) -> DataFrame:
    """Read the staging batches in ``trays`` with the image source and apply ``as_rows`` to the result."""
    staging = Folder(root)
    # A staged file's path identifies its destination, so one scan covers both sink and non-sink batches.
    in_sink_batch = col("origin").contains(f"{posixpath.basename(root)}/{_SINK_PREFIX}")

    def read_images(
        paths: list[str],
        kind: str,
        depth: int,
        orientation: int = UPRIGHT,
        to_sink: bool = False,
    ) -> DataFrame:
        images_df = load_files(
            spark, "image", paths, dropInvalid=kind != "sheets"
        ).select("image.*")
        relative_path = substring_index(uri_to_path(col("origin")), "/", -depth)
        metadata_cols = {
            "kind": lit(kind),
            "name": relative_path,
            "orientation": lit(orientation),
        }
        return images_df.withColumns(
            metadata_cols | {"to_sink": in_sink_batch | to_sink}
        )

    paths_by_scan = defaultdict(list)
    for batch in trays:
        for kind in ("sheets", "singles"):
            if getattr(batch, kind):
                paths_by_scan[kind, 3].append(f"{root}/{batch.name}/{kind}")
        if batch.in_place:
            for image_format, depth, orientation, path in staging.read_json(
                f"{batch.name}/{_IN_PLACE_MANIFEST}"
            ):
                paths_by_scan[image_format, depth, orientation, batch.to_sink].append(
                    path
                )
    images_df = reduce(
        DataFrame.union,
        (read_images(paths, *key) for key, paths in paths_by_scan.items()),
    )
    return map_batches(images_df, as_rows, DECODED_SCHEMA)


def _to_rgb_batches(
    staging: Folder,
    spares: dict[bool, _StagingBatch],
    sink: Sink | None,
    batches: Batches,
) -> Batches:
    def iter_output_rows(image: dict, data: pa.Scalar) -> Iterator[tuple]:
        fallback_name = spares[image["to_sink"]].name
        for *key, image_format, orientation, raw in _extract_images(
            image, data.as_buffer(), staging, fallback_name
        ):
            pixels = apply_exif_orientation(raw, orientation)
            if image["to_sink"]:
                sink(*key, pixels)
            yield *key, image_format, *pixels.shape[:2], (
                None if image["to_sink"] else pixels.tobytes()
            )

    for batch in batches:
        if rows := list(
            chain(
                *map(
                    iter_output_rows,
                    batch.drop_columns("data").to_pylist(),
                    batch["data"],
                )
            )
        ):
            names = [*FILE_KEY, "image_format", "height", "width", "pixels"]
            types = [*[pa.string()] * 3, pa.int32(), pa.int32(), pa.binary()]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True), types)), names
            )


def _extract_images(
    image: dict, data: pa.Buffer, staging: Folder, fallback_name: str
) -> Iterator[tuple]:
    """Yield the folder, file name, format, orientation and RGB pixels of each image in an image source row."""
    if image["kind"] == "singles":
        *metadata, deep_layout = _decode_path_metadata(image["origin"])
        yield *metadata, (
            DeepLayout(*deep_layout).high_bytes(data)
            if deep_layout
            else _to_rgb(image, data)
        )
    elif image["kind"] == "sheets":
        manifest = staging.read_json(image["name"].replace("/sheets/", "/captions/"))
        tiles = [SmallPicture(*entry) for entry in manifest]
        if len(data):
            for tile, pixels in zip(
                tiles, cut_sheet(_to_rgb(image, data), tiles), strict=True
            ):
                yield tile.folder, tile.file_name, tile.image_format, tile.orientation, pixels
        else:
            files = zip(tiles, files_of_sheet(staging.read(image["name"])), strict=True)
            _stage_images_individually(
                staging,
                fallback_name,
                [tile._replace(content=content) for tile, content in files],
            )
    else:
        yield *posixpath.split(image["name"]), image["kind"], image[
            "orientation"
        ], _to_rgb(image, data)


def _to_rgb(image: dict, data: pa.Buffer) -> np.ndarray:
    """Convert the image source's greyscale, BGR or BGRA data to RGB."""
    pixels = np.frombuffer(data, np.uint8).reshape(image["height"], image["width"], -1)
    return np.stack(
        [pixels[:, :, min(channel, pixels.shape[2] - 1)] for channel in (2, 1, 0)],
        axis=2,
    )
