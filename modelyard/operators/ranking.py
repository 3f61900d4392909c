"""Distributed sorting and row numbering, without moving a table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from modelyard.functions.arrays import array_literal
from modelyard.functions.scalars import ColumnOrName
from modelyard.operators.columns import present_value
from modelyard.operators.joins import with_group_stats
from modelyard.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized to fix the sampled
    range boundaries. The global number is the local number plus the sizes of all earlier partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = get(array_literal(list(offsets), "bigint"), partition_id)
    return indexed.withColumn(
        output_col, offset + F.col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    ).drop("_id")


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, along with ``group_size``.

    A large group spans multiple range partitions, so it is numbered in parallel.
    """
    numbered = with_row_number(df, [*by, *order_by], output_col)
    with_stats = with_group_stats(
        numbered, by, _first=F.min(output_col), group_size=count("*")
    )
    return with_stats.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")


def sort_values(
    df: DataFrame, col: str, key: str, ascending: bool = False
) -> DataFrame:
    """Add ``sort_no``, the 1-based rank by ``col``. Missing values sort last; ``key`` breaks ties."""
    value = present_value(df, col)
    sort_expr = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    return with_row_number(df, [sort_expr, key], "sort_no")


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``key``, with 0-based ``row_no`` and ``row_count``."""
    row_count = df.count()

    def add_row_numbers(subset: DataFrame, offset: int) -> DataFrame:
        sorted_rows = sort_array(
            collect_list(struct(key, struct(*df.columns).alias("row")))
        )
        return (
            subset.agg(sorted_rows.alias("rows"))
            .select(posexplode("rows"))
            .select("col.row.*", (F.col("pos").cast("bigint") + offset).alias("row_no"))
        )

    tail_size = max(0, min(n, row_count - n))
    head = add_row_numbers(df.orderBy(key).limit(n), 0)
    tail = add_row_numbers(
        df.orderBy(desc(key)).limit(tail_size), row_count - tail_size
    )
    return head.unionByName(tail).withColumn("row_count", lit(row_count).cast("bigint"))
