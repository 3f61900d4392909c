"""List and read folder trees as DataFrames with one row per file.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, and hold the
whole listing on the driver. This module lists and reads on the executors and includes every file.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, nullif

from modelyard.filesystem import Folder, is_mounted
from modelyard.sources.paged_listing import ListingEntry, PagedTreeLister
from modelyard.sources.scans import scan_path
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize, qualify_path, release, create_scratch_table

FILE_KEY = ("folder", "file_name")
BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 20_000
BYTES_PER_BATCH = 16 * 2**20
# Maximum entries in a folder assigned to a task. On unmounted stores the full listing is held in memory.
ENTRIES_PER_LISTING = 500_000

_ENTRY_SCHEMA = "folder string, file_name string, modified_at timestamp, byte_count bigint, is_file boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "byte_count": pa.int64(),
        "is_file": pa.bool_(),
    }
)


def list_folder_tree(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the files under ``root`` as ``(folder, file_name, modified_at, byte_count)``.

    ``folder`` is relative to ``root``. Second-level folders, such as the class folders of an image
    dataset, are listed by parallel tasks. The listing of a large folder is never held in memory:
    mounted filesystems are streamed entry by entry, and other stores are paginated.
    """
    root = qualify_path(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    tree = _resolve_executor_folder(root)
    if is_mounted(root):
        root_table = pa.Table.from_batches(
            [_entry_batch([ListingEntry("", "", None, None, False)])]
        )
        initial_df = spark.createDataFrame(root_table, _ENTRY_SCHEMA)
        recursive_flags = (False, False, True)
    else:
        driver_entries = PagedTreeLister(spark, root).open_crowded(
            ENTRIES_PER_LISTING if tree else 0
        )
        initial_df = create_scratch_table(
            spark, "pages", partial(_materialize_entries, spark, driver_entries)
        )
        recursive_flags = (True,) if tree else ()
    entries_df = initial_df
    for recursive in recursive_flags:
        expand_folders = partial(_expand_folders, tree, recursive)
        entries_df = map_batches(
            entries_df.repartition(parallelism, *FILE_KEY),
            expand_folders,
            _ENTRY_SCHEMA,
        )
    listing_df = materialize(entries_df.filter("is_file").drop("is_file"), "listing")
    release(initial_df)
    return listing_df


def read_folder_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root`` as ``(folder, file_name, modified_at, scan_path, file_bytes)``."""
    return read_listed_files(list_folder_tree(spark, root), root)


def relative_file_path() -> Column:
    """Return a listed file's path relative to the root of its tree."""
    return concat_ws("/", nullif("folder", lit("")), "file_name")


def repartition_by_size(listing_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with row count and total ``byte_count``."""
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    file_count, byte_count = listing_df.agg(count("*"), F.sum("byte_count")).first()
    required_partitions = math.ceil(
        max(file_count / FILES_PER_TASK, (byte_count or 0) / BYTES_PER_TASK)
    )
    return listing_df.repartition(max(required_partitions, parallelism), *key)


def read_listed_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files, partitioning by path to spread large folders across tasks.

    ``scan_path`` is the path for Spark's built-in sources, or null if they do not support the file name.
    """
    spark = listing_df.sparkSession
    partitioned_df = repartition_by_size(listing_df, FILE_KEY).withColumn(
        "scan_path", scan_path(spark, root, relative_file_path())
    )
    schema = "folder string, file_name string, modified_at timestamp, scan_path string, file_bytes binary"
    return map_batches(
        partitioned_df, partial(_read_files, Folder(qualify_path(spark, root))), schema
    )


def _resolve_executor_folder(root: str) -> Folder | None:
    """Return a ``Folder``, or None if Arrow does not support the store or lacks its native library."""
    try:
        return Folder(root)
    except (pa.ArrowInvalid, OSError):
        return None


def _entry_batch(entries: Iterable[ListingEntry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(entries, pa.struct(_ENTRY_ARROW_SCHEMA))
    )


def _materialize_entries(
    spark: SparkSession, entries: Iterable[ListingEntry], table: str
) -> DataFrame:
    folder = Folder(table)
    for part_index, chunk in enumerate(chain([()], batched(entries, FILES_PER_TASK))):
        with folder.create(f"part-{part_index}.parquet") as file:
            pq.write_table(pa.Table.from_batches([_entry_batch(chunk)]), file)
    return spark.read.schema(_ENTRY_SCHEMA).parquet(table)


def _expand_folders(tree: Folder, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder entry with its contents; file entries pass through unchanged."""
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_ENTRY_ARROW_SCHEMA)
        for parent in batch.filter(pc.invert(batch["is_file"])).to_pylist():
            entries = tree.entries(ListingEntry(**parent).name, recursive)
            rows = (
                ListingEntry(
                    *posixpath.split(path), info.mtime, info.size, info.is_file
                )
                for path, info in entries
            )
            yield from map(_entry_batch, batched(rows, FILES_PER_TASK))


def _read_files(tree: Folder, batches: Batches) -> Batches:
    for batch in batches:
        max_file_size = pc.max(batch["byte_count"]).as_py() or 1
        rows_per_chunk = max(1, BYTES_PER_BATCH // max_file_size)
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk).drop_columns("byte_count")
            paths = map(
                posixpath.join,
                chunk["folder"].to_pylist(),
                chunk["file_name"].to_pylist(),
            )
            yield chunk.append_column(
                "file_bytes", pa.array(map(tree.read, paths), pa.binary())
            )
