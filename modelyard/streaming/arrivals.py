"""Read a landing folder as a stream, and backfill one from a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor

from modelyard.filesystem import Folder
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.sources.schemas import schema_with_splits
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs, store

NUM_BACKFILL_LOADS = 3
LOADED_MARKER = "_LOADED"

ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Stream the Parquet files under ``landing_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(schema_with_splits(table_name))
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.parquet(landing_dir)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    out: JobOutputs,
    output_mode: str = "append",
) -> None:
    """Process all available data, resuming from the checkpoint in ``out``.

    ``process_batch`` must be idempotent, as the last micro-batch may be replayed after a restart.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", out.path("checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for streams started in this context, unless already configured."""
    unset_keys = [key for key in ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def backfill(
    job: Callable[[DataFrame], DataFrame],
    data_dir: str,
    table_name: str,
    key_cols: Sequence[str],
    out: JobOutputs,
) -> DataFrame:
    """Replay a stored table through a streaming job in several loads and return the final result.

    Rows are randomly assigned to loads by ``key_cols``, so they arrive out of order, and the job
    restarts between loads. All loads are written in one pass, and each restart sees one more. A later
    call with the same ``out`` finds the existing loads and does not reprocess them.
    """
    landing_dir = out.path("landing")
    if not Folder(landing_dir).exists(LOADED_MARKER):
        load_no = floor(uniform(0, NUM_BACKFILL_LOADS, DEFAULT_SEED, *key_cols))
        store(
            read_table(out.spark, data_dir, table_name).withColumn("load", load_no),
            landing_dir,
            ["load"],
        )
        Folder(landing_dir).write(LOADED_MARKER, b"")
    for max_load_no in range(NUM_BACKFILL_LOADS):
        result_df = job(
            read_landing_stream(
                out.spark, f"{landing_dir}/load=[0-{max_load_no}]", table_name
            )
        )
    return result_df
