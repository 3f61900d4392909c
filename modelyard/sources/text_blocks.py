"""Read the text files in a directory tree as numbered blocks of lines, using Spark's text source.

The source splits large files and reports each line's file and split, but not its line number.
Lines get monotonically increasing ids on read and are materialized once to keep ids and splits stable.
A line's number is its position in its split plus the line counts of the preceding splits, which
takes only one small row per split to compute.
"""

from __future__ import annotations

import math
import shutil
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from modelyard.filesystem import Folder
from modelyard.sources.folder_trees import (
    BYTES_PER_BATCH,
    repartition_by_size,
    list_folder_tree,
    relative_file_path,
)
from modelyard.sources.scans import (
    FILES_PER_SCAN,
    full_path,
    load_files,
    uri_to_path,
    scan_path,
    strip_scheme_and_host,
)
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import (
    materialize,
    qualify_path,
    release,
    scratch_folder,
    create_scratch_table,
)

LINES_PER_BLOCK = 1_000

# The text source treats files with these extensions as compressed, regardless of their content.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_BYTE_ORDER_MARK_BYTES = 3


def read_text_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Read UTF-8 files of any size under ``root`` in blocks of up to ``LINES_PER_BLOCK`` lines.

    Each row has ``folder``, ``file_name`` (relative to ``root``), ``modified_at``, the file's
    ``first_line``, and the block's ``text``, ``line_count`` and line offset (``lines_before``).
    Lines are split on LF and keep their line endings, so concatenating a file's blocks in order
    reproduces it, with any BOM removed and invalid bytes replaced. An empty file yields one empty block.
    """
    listing_df = list_folder_tree(spark, root)
    with scratch_folder(spark, "text-files") as staging_dir:
        rel_path = relative_file_path()
        in_place_path = when(
            ~rel_path.rlike(_COMPRESSED_SUFFIX_PATTERN),
            scan_path(spark, root, rel_path),
        )
        copy_name = when(in_place_path.isNull(), sha2(rel_path, 256))
        path = coalesce(in_place_path, full_path(spark, staging_dir, copy_name))
        files = listing_df.withColumns(
            {"file_name": rel_path, "copy": copy_name, "path": path}
        )
        copy_files = partial(
            _copy_files, Folder(qualify_path(spark, root)), Folder(staging_dir)
        )
        blocks_df = create_scratch_table(
            spark, "text-blocks", partial(_write_line_blocks, files, copy_files)
        )
    splits_df = materialize(_compute_split_offsets(blocks_df, files), "text-splits")
    release(listing_df)

    lines_before = coalesce(col("first_id") + col("id_to_number"), lit(0))
    line_count = coalesce("line_count", lit(0))
    joined_df = blocks_df.join(splits_df, ["uri", "split"])
    empty_files_df = splits_df.filter(isnull("uri"))

    def restore_line_ending(col_name: str, last_line_no: Column) -> Column:
        line_ending = when(col("endless_line").eqNullSafe(last_line_no), "").otherwise(
            "\n"
        )
        return coalesce(make_valid_utf8(concat(col_name, line_ending)), lit("")).alias(
            col_name
        )

    return joined_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        "folder",
        "file_name",
        "modified_at",
        restore_line_ending("first_line", lit(1)),
        restore_line_ending("text", lines_before + line_count),
        line_count.alias("line_count"),
        lines_before.alias("lines_before"),
    )


def _write_line_blocks(
    files: DataFrame, copy_files: Callable[[Batches], Batches], table: str
) -> DataFrame:
    """Read ``files`` with a bounded file count per scan and write their lines to ``table`` in blocks."""
    spark = files.sparkSession
    file_count, copy_count = files.agg(count("*"), count("copy")).first()
    if copy_count:
        to_copy_df = repartition_by_size(files.filter(isnotnull("copy")), ["copy"])
        map_batches(to_copy_df, copy_files, to_copy_df.schema).count()
    scan_count = max(1, math.ceil(file_count / FILES_PER_SCAN))
    for scan_index in range(scan_count):
        scan_files_df = files.filter(
            pmod(xxhash64("path"), lit(scan_count)) == scan_index
        )
        paths = scan_files_df.select("path").toArrow()["path"].to_pylist()
        lines_df = load_files(spark, "text", paths, lineSep="\n").select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
            "value",
        )
        sorted_lines = sort_array(collect_list(struct("id", "value")))
        blocks_df = lines_df.groupBy(
            "uri", "split", expr(f"id div {LINES_PER_BLOCK}").alias("block")
        ).agg(
            F.min("id").alias("first_id"),
            count("*").alias("line_count"),
            array_join(sorted_lines["value"], "\n").alias("text"),
        )
        blocks_df.write.parquet(table, mode="append")
    return spark.read.schema(blocks_df.schema).parquet(table)


def _compute_split_offsets(blocks_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return each split's file metadata and id-to-line-number offset, plus one row per empty file.

    ``endless_line`` is the file's last line number if it has no trailing LF. The source does not report
    this, but in that case the lines plus one LF each exceed the file size by one byte, ignoring any BOM.
    """
    splits_df = blocks_df.withColumn("first_line", substring_index("text", "\n", 1))
    splits_df = splits_df.withColumn("bytes", octet_length("text") + 1).groupBy(
        "uri", "split"
    )
    splits_df = splits_df.agg(
        F.min("first_id").alias("least_id"),
        min_by("first_line", "first_id").alias("first_line"),
        F.sum("line_count").alias("lines"),
        F.sum("bytes").alias("bytes"),
    )
    running_window = Window.partitionBy("uri").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = splits_df.select(
        "uri",
        "split",
        first("first_line").over(running_window).alias("first_line"),
        (F.sum("lines").over(running_window) - col("lines") - col("least_id")).alias(
            "id_to_number"
        ),
        F.sum("lines").over(file_window).alias("lines"),
        F.sum("bytes").over(file_window).alias("bytes"),
    )
    extra_bytes = pmod(col("bytes") - col("byte_count"), lit(_BYTE_ORDER_MARK_BYTES))
    unlisted_error = raise_error(concat(lit("No listed file has the address "), "uri"))
    joined_df = offsets_df.join(
        files, uri_to_path(col("uri")) == strip_scheme_and_host(col("path")), "full"
    )
    return joined_df.withColumns(
        {
            "file_name": coalesce("file_name", unlisted_error),
            "endless_line": when(extra_bytes == 1, col("lines")),
        }
    ).drop("lines", "bytes", "byte_count", "copy", "path")


def _copy_files(tree: Folder, copies: Folder, batches: Batches) -> Batches:
    for batch in batches:
        for file_name, copy_name in zip(
            batch["file_name"].to_pylist(), batch["copy"].to_pylist(), strict=True
        ):
            with tree.open(file_name) as source, copies.create(copy_name) as target:
                shutil.copyfileobj(source, target, BYTES_PER_BATCH)
        yield batch
