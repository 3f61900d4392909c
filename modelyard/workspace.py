"""Shared storage for intermediate tables and job outputs.

Any data that must survive executor loss is written under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cache, partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from modelyard.filesystem import Folder
from modelyard.session import run_concurrently

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
OUTPUT_MARKER = "_JOB"

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_default_filesystems: weakref.WeakKeyDictionary[SparkSession, str] = (
    weakref.WeakKeyDictionary()
)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against ``fs.defaultFS`` so direct file I/O uses the same filesystem as Spark.

    Otherwise, ``Folder`` would resolve a path without a scheme to each node's local disk.
    """
    path = path.rstrip("/")
    if re.match(r"\w+:/", path) or (
        default_fs := _get_default_filesystem(spark)
    ).startswith("file:"):
        return path
    if not path.startswith("/"):
        raise ValueError(
            f"{path} must be absolute, or have a scheme, to lie on {default_fs}"
        )
    return re.match(r"\w+://[^/]*", default_fs)[0] + path


def _get_default_filesystem(spark: SparkSession) -> str:
    if spark not in _default_filesystems:
        _default_filesystems[spark] = spark.sql("SET fs.defaultFS").collect()[0].value
    return _default_filesystems[spark]


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return qualify_path(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data that is deleted on process exit."""
    return f"{_get_scratch_dir(get_shared_root(spark))}/{label}-{uuid.uuid4().hex}"


@cache
def _get_scratch_dir(root: str) -> str:
    scratch = f"{root}/scratch-{uuid.uuid4().hex}"
    atexit.register(_remove_scratch_dir, scratch)
    return scratch


def _remove_scratch_dir(scratch: str) -> None:
    with suppress(OSError, ValueError):
        folder = Folder(scratch)
        folder.filesystem.delete_dir(folder.root)


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    **options: object,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame backed by the written files.

    ``options`` are passed to the DataFrameWriter.
    """
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path, compression=compression)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    **options: object,
) -> DataFrame:
    """Checkpoint ``df`` to shared storage, truncating its lineage. The result survives executor loss."""
    write_fn = partial(
        store, df, partition_by=partition_by, compression=compression, **options
    )
    return create_scratch_table(df.sparkSession, label, write_fn)


def create_scratch_table(
    spark: SparkSession, label: str, write_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``write_fn`` with a new scratch path and return its table, which :func:`release` can delete."""
    path = new_scratch_path(spark, label)
    df = write_fn(path)
    _materialized_paths[df] = path
    return df


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in shared storage and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        _remove_scratch_dir(path)


@contextmanager
def folder_beside(path: str) -> Iterator[str]:
    """Yield a staging path on the same filesystem as ``path`` and delete it on exit."""
    staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        _remove_scratch_dir(staging_path)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`.

    Released tables must not be read again. Other DataFrames are ignored.
    """
    for df in tables:
        if df in _materialized_paths:
            _remove_scratch_dir(_materialized_paths.pop(df))


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for iterative fitting and unpersist it on exit. Lineage is preserved."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


class JobOutputs:
    """A job's output directory. Saving a table overwrites it, so reruns do not duplicate rows.

    To avoid overwriting unrelated data, the directory must be new, empty or marked as job output.
    """

    def __init__(self, spark: SparkSession, root: str | None, job: str):
        self.spark = spark
        self.root = qualify_path(
            spark, root or f"{get_shared_root(spark)}/{job}-{uuid.uuid4().hex}"
        )
        folder = Folder(self.root)
        if not folder.exists(OUTPUT_MARKER):
            if folder.exists("") and any(folder.entries()):
                raise FileExistsError(f"{self.root} holds files that no job wrote")
            folder.write_in_place(OUTPUT_MARKER, job.encode())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        return store(df, self.path(name), partition_by)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a saved table, or return an empty DataFrame if it has not been written yet."""
        paths = [self.path(name)] if Folder(self.root).exists(name) else []
        return self.spark.read.schema(schema).parquet(*paths)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return file-backed DataFrames keyed by name."""
        write_fns = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_fns), strict=True))
