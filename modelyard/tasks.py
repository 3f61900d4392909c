"""Run this package's Python code in Spark tasks and partition their input."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.filesystem import Folder
from modelyard.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Defaults that the session can override. Tasks constantly allocate and free multi-megabyte arrays. On
# virtual machines, faulting in huge pages for them can cost several times the computation. Sharing one
# allocator lets Arrow and NumPy reuse each other's freed memory.
WORKER_ENVIRONMENT = {
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}
# Several copies of a batch are buffered on its way to a Python worker, all outside the executor's heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext and apply worker memory defaults."""
    package_dir = Path(__file__).parent
    for name, value in WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    for name, value in BATCH_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    with _ship_lock:
        # A package imported from a zip file has already been distributed via --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.write(source, source.relative_to(package_dir.parent))
        parent, name = f"{new_scratch_path(spark, package_dir.name)}.zip".rsplit("/", 1)
        Folder(parent).write(name, archive.getvalue())
        spark.sparkContext.addPyFile(f"{parent}/{name}")
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def repartition_if_few_splits(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize expensive per-row work.

    A scan with enough partitions is returned unchanged, which avoids shuffling large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_cols)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
