"""Exact top-k BM25 retrieval of documents for a set of query items, using integer scores.

Queries are broadcast one size-checked block at a time, so documents are never shuffled. A single
pass reduces each document to its length and its term frequencies for the block's vocabulary, which
also yields the corpus statistics. Each task then searches its partition with ``dual_tree``, and
only its top-k hits per query are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from modelyard.llm.batches import chunk_text_batches
from modelyard.llm.dual_tree import TopKSearch, SparseVectors
from modelyard.llm.words import ALPHANUMERIC_OR_NOT_ASCII, split_words
from modelyard.session import run_concurrently, create_local_df
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize, release

BLOCK_BYTES = 8 * 2**20
# A block only exceeds this limit if a single query item is roughly this large.
MAX_BLOCK_BYTES = 64 * 2**20

_BYTES_PER_HIT = 16
_COUNTS_SCHEMA = "id bigint, length bigint, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weight, in thousandths, for each document frequency."""
        ratios = (
            (2 * n_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self, counts: SparseVectors, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> SparseVectors:
        """Return saturated term frequencies, in millionths, normalized by document ``lengths``."""
        b = self.b_percent
        norms = np.array(
            [100 - b + b * length * n_docs // n_terms for length in lengths.tolist()]
        )
        tf = counts.values.astype(np.int64)
        return counts._replace(
            values=10**9 * tf // (1000 * tf + self.k1_tenths * norms[counts.owners()])
        )


class _QueryBlock(NamedTuple):
    """IDF-weighted query vectors, along with the corpus's document and token counts."""

    ids: pa.Array
    vectors: SparseVectors
    vocabulary_size: int
    n_docs: int
    n_terms: int


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated, and an item's terms are deduplicated. Only positive scores are returned. Ties
    are broken by ascending document id, which must be an integer.

    Null and empty texts have no terms: such items produce no rows, and such documents are excluded
    from the corpus statistics. Duplicate documents are counted and ranked separately. Documents with
    a null id are counted but not ranked. Items with the same id, including null, are merged into one
    query with the union of their terms. The result is empty if either input is empty. Other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(col(id_col).cast("bigint"), col(text_col).cast("string")).toDF(
        "id", "text"
    )
    queries = items.select(col(item_id_col), col(item_text_col).cast("string")).toDF(
        "item_id", "text"
    )
    hits = (
        _search_block(texts, block, k, scoring)
        for block in _split_query_blocks(queries.distinct(), k)
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    ranked = reduce(DataFrame.union, hits).select(
        "item_id", rank.alias("rank"), "doc_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _split_query_blocks(queries: DataFrame, k: int) -> list[DataFrame]:
    """Hash-partition ``queries`` into blocks of about ``BLOCK_BYTES``, counting text and top-k hits."""
    row_bytes = octet_length(concat_ws("", col("item_id").cast("string"), "text"))
    size = F.sum(row_bytes.cast("bigint") + k * _BYTES_PER_HIT).alias("size")
    n_blocks = math.ceil((queries.agg(size).first()[0] or 1) / BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id"), lit(n_blocks))
    if (
        n_blocks > 1
        and queries.groupBy(block_id).agg(size).agg(F.max("size")).first()[0]
        > MAX_BLOCK_BYTES
    ):
        raise ValueError(f"An item is too large for a block of {MAX_BLOCK_BYTES} bytes")
    return [queries.filter(block_id == i) for i in range(n_blocks)]


def _search_block(
    texts: DataFrame, queries: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    """Return materialized candidate hits that include the top ``k`` for every query in the block."""
    spark = texts.sparkSession
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    ids, vocabulary, vectors = _read_items(queries.toArrow())
    if not len(vocabulary):
        return create_local_df(spark, [], schema)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    counts = materialize(
        map_batches(texts, partial(_count_terms, vocab_bc), _COUNTS_SCHEMA),
        "term-counts",
    )

    corpus_stats = counts.agg(count("*"), F.sum("length"))
    term_stats = counts.select(explode("terms").alias("term")).groupBy("term").count()
    (n_docs, n_terms), doc_freq_table = run_concurrently(
        spark, corpus_stats.first, term_stats.toArrow
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    weighted = vectors._replace(
        values=scoring.weights(doc_freqs, n_docs)[vectors.terms]
    )
    order = _order_by_shared_term(weighted)
    block = _QueryBlock(
        ids.take(order), weighted.take(order), len(vocabulary), n_docs, n_terms
    )

    block_bc = spark.sparkContext.broadcast(block)
    rankable = counts.filter(isnotnull("id") & (F.size("terms") > 0))
    hits = materialize(
        map_batches(rankable, partial(_partition_top_k, block_bc, k, scoring), schema),
        "hits",
    )
    release(counts)
    vocab_bc.destroy()
    block_bc.destroy()
    return hits


def _read_items(queries: pa.Table) -> tuple[pa.Array, pa.Array, SparseVectors]:
    """Return the distinct item ids, the vocabulary, and a sparse term vector for each id."""
    ids = queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = split_words(queries["text"].combine_chunks(), ALPHANUMERIC_OR_NOT_ASCII)
    terms = words.values.dictionary_encode()
    row_ids = np.repeat(ids.indices.to_numpy(), np.diff(words.bounds))
    vectors = SparseVectors.counting(
        row_ids, terms.indices.to_numpy(), len(ids.dictionary)
    )
    return ids.dictionary, terms.dictionary, vectors


def _order_by_shared_term(queries: SparseVectors) -> np.ndarray:
    """Return the indices of non-empty queries, sorted by their top-weighted term shared with another query."""
    is_shared = np.bincount(queries.terms)[queries.terms] > 1
    non_empty = np.flatnonzero(np.diff(queries.bounds))
    sort_keys = np.maximum.reduceat(
        queries.values * is_shared << 32 | queries.terms, queries.bounds[non_empty]
    )
    return non_empty[np.argsort(sort_keys)]


def _count_terms(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Yield the length and in-vocabulary term frequencies of each document that has any terms."""
    for chunk in chunk_text_batches(batches):
        words = split_words(chunk["text"], ALPHANUMERIC_OR_NOT_ASCII)
        lengths = np.diff(words.bounds)
        terms = pc.index_in(words.values, vocabulary.value).fill_null(-1).to_numpy()
        in_vocab = terms >= 0
        counts = SparseVectors.counting(
            np.repeat(np.arange(len(chunk)), lengths)[in_vocab],
            terms[in_vocab],
            len(chunk),
        )
        offsets, *columns = (array.astype(np.int32) for array in counts)
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        batch = pa.record_batch(
            [chunk["id"], lengths, *list_arrays], ["id", "length", "terms", "counts"]
        )
        yield batch.filter(lengths > 0)


def _partition_top_k(
    shared: Broadcast, k: int, scoring: Bm25, batches: Batches
) -> Batches:
    """Yield a partition's top ``k`` hits per query. Each batch is a tree, pruned using earlier scores."""
    block = shared.value
    search = TopKSearch(block.vectors, block.vocabulary_size, k)
    for batch in filter(len, batches):
        # Documents of equal length have similar impacts, so sorting tightens the upper bounds.
        # It also groups duplicates together.
        batch = batch.sort_by("length")
        flat_arrays = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
        counts = SparseVectors(batch["terms"].offsets.to_numpy(), *flat_arrays)
        impacts = scoring.impacts(
            counts, batch["length"].to_numpy(), block.n_docs, block.n_terms
        )
        search.add(impacts, batch["id"].to_numpy())
    hits = np.nonzero(search.scores)
    columns = [block.ids.take(hits[0]), search.ids[hits], search.scores[hits]]
    yield pa.record_batch(columns, ["item_id", "doc_id", "score"])
