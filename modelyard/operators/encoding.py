"""Encoding and decoding of categorical values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, map_from_arrays, try_element_at

from modelyard.functions.arrays import one_hot
from modelyard.operators.joins import skew_aware_left_join
from modelyard.operators.ranking import with_row_number
from modelyard.workspace import cached

# Up to this cardinality, codes are assigned on the driver to avoid a distributed sort.
FEW_VALUES = 1_000


def code_table(df: DataFrame, col: str) -> DataFrame:
    """Return ``(value, frequency, code)`` per distinct non-null value, coded from 0 in sort order."""
    values = df.select(F.col(col).alias("value")).filter(isnotnull("value"))
    with cached(values.groupBy("value").agg(count("*").alias("frequency"))) as counts:
        head = counts.limit(FEW_VALUES + 1).toArrow()
        if head.num_rows > FEW_VALUES:
            return with_row_number(counts, ["value"], "code").withColumn(
                "code", F.col("code") - 1
            )
    codes = pa.array(range(head.num_rows), pa.int64())
    return df.sparkSession.createDataFrame(
        head.sort_by("value").append_column("code", codes)
    )


def apply_codes(df: DataFrame, col: str, codes: DataFrame, code_col: str) -> DataFrame:
    """Add ``code_col`` by looking up ``col`` in a ``code_table``; null for null or unseen values."""
    lookup_df = codes.select(
        F.col("value").alias(col), F.col("code").alias(code_col), "frequency"
    )
    return skew_aware_left_join(df, lookup_df, col, "frequency")


def label_encode(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add ``<col>_code`` for each column, fitting the codes on ``fit_on`` (default: ``df``)."""
    fit_df = df if fit_on is None else fit_on
    for name in cols:
        df = apply_codes(df, name, code_table(fit_df, name), f"{name}_code")
    return df


def build_class_index(df: DataFrame, col: str = "class_name") -> DataFrame:
    """Return ``(class_name, class_code, class_size)``, with classes coded from 0 in name order."""
    return code_table(df, col).select(
        F.col("value").alias("class_name"),
        F.col("code").cast("int").alias("class_code"),
        F.col("frequency").alias("class_size"),
    )


def with_class_codes(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_code`` by joining the output of ``build_class_index`` on ``class_name``."""
    return skew_aware_left_join(df, classes, "class_name", "class_size")


def one_hot_labels(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_code`` and ``one_hot``, with one element per class from ``build_class_index``."""
    encoded_df = with_class_codes(df, classes)
    return encoded_df.withColumn("one_hot", one_hot("class_code", classes.count()))


def map_values(
    df: DataFrame, col: str, mapping: Mapping[Any, Any], into: str
) -> DataFrame:
    """Write the mapped value of ``col`` to the column ``into``. Unmapped values become null."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return df.withColumn(into, try_element_at(lookup_map, F.col(col)))


def decode_labels(
    df: DataFrame,
    code_col: str,
    names: DataFrame,
    name_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name_col`` with the ``entry_name`` in ``names`` for each code, or null if unmatched.

    ``within`` lists additional join keys. No broadcast hint is set: Spark broadcasts ``names`` if
    it is small enough, and shuffles otherwise.
    """
    lookup_df = names.select(*within, "code", "entry_name").toDF(
        *within, code_col, name_col
    )
    return df.join(lookup_df, [*within, code_col], "left").select(*df.columns, name_col)
