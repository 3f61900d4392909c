"""Read selected files from a directory tree with Spark's built-in file sources.

These sources skip names that start with ``.`` or ``_``, treat brackets and wildcards as glob
patterns, and fail on colons. On a mount, non-ASCII names also depend on each executor's locale.
Files with such names must be copied before reading; all others are read in place.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, replace, url_decode, when

from modelyard.filesystem import is_mounted
from modelyard.session import with_settings
from modelyard.workspace import qualify_path

# Spark holds a scan's file listing in memory, so larger inputs are split across several scans.
FILES_PER_SCAN = 500_000

_SCHEME_AND_HOST_PATTERN = r"\A\w+:(?://[^/]*)?(?=/)"
_UNREADABLE_PATH_PATTERN = r"[\x00-\x1F:\\{}\[\]*?]|/[._][^/]*\z|\._COPYING_\z"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def full_path(spark: SparkSession, root: str, relative_path: Column) -> Column:
    """Return the absolute path of ``relative_path`` under ``root``, keeping the root's scheme if any."""
    root = f"{qualify_path(spark, root)}/"
    prefix = re.match(_SCHEME_AND_HOST_PATTERN, root)
    root = (
        prefix[0] + posixpath.normpath(root[prefix.end() :])
        if prefix
        else os.path.abspath(root)
    )
    return concat(lit(posixpath.join(root, "")), relative_path)


def scan_path(spark: SparkSession, root: str, relative_path: Column) -> Column:
    """Return a file's :func:`full_path`, or null if Spark's file sources cannot read that path."""
    path = full_path(spark, root, relative_path)
    unreadable_pattern = _UNREADABLE_PATH_PATTERN + r"|[^\x00-\x7E]" * is_mounted(
        qualify_path(spark, root)
    )
    return when(~strip_scheme_and_host(path).rlike(unreadable_pattern), path)


def strip_scheme_and_host(path: Column) -> Column:
    """Remove the scheme and host from a full path."""
    return regexp_replace(path, _SCHEME_AND_HOST_PATTERN, "")


def uri_to_path(uri: Column) -> Column:
    """Decode a file source's percent-encoded URI to a path without scheme or host."""
    return url_decode(replace(strip_scheme_and_host(uri), lit("+"), lit("%2B")))


def load_files(
    spark: SparkSession, source: str, paths: Sequence[str], **options: object
) -> DataFrame:
    """Load files or folders in one scan, capping listing parallelism to avoid one task per path."""
    with with_settings(
        spark, {_LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.load(list(paths), source, recursiveFileLookup=True, **options)
