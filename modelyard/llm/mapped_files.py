"""Read-only memory-mapped arrays shared by all workers on an executor.

The source files are stored in the shared folder. On a mounted filesystem they are mapped in place.
On HDFS or an object store, Spark downloads them once per executor, including replacement executors.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from modelyard.filesystem import Folder, is_mounted


def write_arrays(
    folder: str, name: str, arrays: Mapping[str, np.ndarray | pa.Array]
) -> None:
    """Write arrays, which may differ in length, to a single Arrow IPC file. The write is idempotent."""
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(a)], a)
            for key, a in arrays.items()
        }
    )
    with Folder(folder).create(name) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)


def distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Make a fully written folder available for tasks to memory-map. Its base name must be unique."""
    if not is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def mmap_arrays(folder: str, name: str) -> list[pa.Array]:
    """Memory-map the arrays in a file. Outside a task, a file on unmounted storage is read in full."""
    local_copy = TaskContext.get() and SparkFiles.get(posixpath.basename(folder))
    source_path = local_copy if local_copy and os.path.isdir(local_copy) else folder
    source_dir = Folder(source_path)
    with (
        pa.memory_map(f"{source_dir.root}/{name}")
        if is_mounted(source_path)
        else source_dir.open(name)
    ) as file:
        return [column.values for column in pa.ipc.open_file(file).get_batch(0).columns]
