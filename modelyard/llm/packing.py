"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length pieces and a shorter remainder. Only the histogram of piece
lengths is collected to the driver. ``cutting_stock`` turns it into packing patterns, and a piece's rank
by length determines its pattern and slot. Ranking excludes the token ids, which are materialized
once and joined to their positions at the end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from modelyard.llm.batches import (
    binary_array,
    offsets_from_sizes,
    concat_ranges,
    chunk_text_batches,
)
from modelyard.llm.cutting_stock import plan_layout
from modelyard.llm.tokens import ID_TYPE, TextEncoder
from modelyard.operators.ranking import with_row_number
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize

CHUNK_BYTES = 4 * 2**20

_PIECES_SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    max_padding: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece a sequence and offset.

    Returns the integer id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    ``ids`` holds ``length`` of the document's ``doc_tokens`` token ids, beginning at ``start``, as
    little-endian 32-bit integers. Sequence ids are zero-based, and pieces are contiguous from offset 0.
    The padding fraction of every sequence but the last is at most ``max_padding``. Pieces that no
    pattern can fit within that limit are split once more, which never happens with ``max_padding=1``.

    Null or empty text encodes to just the EOS token. Every row is packed, including those with null
    or duplicate ids. Ties in piece length are broken by id, so the result is independent of row
    order. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select(
        col(id_col).cast("bigint").alias("id"),
        col(text_col).cast("string").alias("text"),
    )
    pieces_df = map_batches(
        texts_df,
        partial(_tokenize_and_split, sc.broadcast(encoder), capacity),
        _PIECES_SCHEMA,
    )
    key_cols = {"piece": monotonically_increasing_id(), "digest": xxhash64("ids")}
    pieces_df = materialize(
        pieces_df.withColumns(key_cols), "pieces", compression="zstd"
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    layout = sc.broadcast(plan_layout(histogram, max_padding))

    def lookup_positions(ranks: pa.Array) -> pa.Array:
        return pa.array(layout.value.positions(ranks.to_numpy() - 1))

    sort_cols = ["length", "id", "start", "digest", "doc_tokens", "piece"]
    ranked_df = with_row_number(pieces_df.select(*sort_cols), sort_cols, "rank")
    positions_df = ranked_df.select(
        "piece", arrow_udf(lookup_positions, "bigint")("rank").alias("position")
    )
    return _assign_sequence_offsets(
        pieces_df.join(positions_df, "piece"), capacity
    ).withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, padded ``ids`` and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = call_function(
        "rpad", concatenated_ids, lit(capacity * ID_TYPE.itemsize), pad_bytes
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _tokenize_and_split(encoder: Broadcast, capacity: int, batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, CHUNK_BYTES):
        token_ids, doc_offsets = encoder.value.encode(chunk["text"])
        token_counts = np.diff(doc_offsets)
        n_pieces = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "id": chunk["id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": binary_array(
                    token_ids, offsets_from_sizes(lengths) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _assign_sequence_offsets(positioned_df: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting pieces that cross a sequence boundary."""
    length = col("length")
    skipped = col("skipped")
    remaining_capacity = capacity - col("position") % capacity
    split_offsets = when(
        length > remaining_capacity, array(lit(0), remaining_capacity)
    ).otherwise(array(lit(0)))
    split_length = when(skipped == 0, least(length, remaining_capacity)).otherwise(
        length - remaining_capacity
    )
    byte_offset, n_bytes = (
        (n_tokens * ID_TYPE.itemsize).cast("int")
        for n_tokens in (skipped, split_length)
    )
    position = col("position") + skipped
    return positioned_df.withColumn("skipped", explode(split_offsets)).select(
        "id",
        (col("start") + skipped).alias("start"),
        split_length.alias("length"),
        substring("ids", byte_offset + 1, n_bytes).alias("ids"),
        "doc_tokens",
        call_function("div", position, lit(capacity)).alias("sequence_id"),
        (position % capacity).alias("offset"),
    )
