"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Texts and benchmark fields are normalised the same way: A-Z is lowercased and the text is tokenized into
words (runs of ASCII letters, digits and non-ASCII characters), which are compared by 64-bit hash. The
patterns are all word n-grams of length ``window`` in a field; a shorter field is a single pattern. The
automaton is written once and memory-mapped by the workers. Each text is scanned once, without a shuffle,
and matches are mapped back to character offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    size,
)

from modelyard.llm.automaton import UNKNOWN, Automaton, build_automaton
from modelyard.llm.batches import (
    offsets_from_sizes,
    flatten_binary_array,
    apply_text_udf,
    concat_ranges,
)
from modelyard.llm.mapped_files import (
    distribute_to_executors,
    mmap_arrays,
    write_arrays,
)
from modelyard.llm.words import (
    ALPHANUMERIC_OR_NOT_ASCII,
    TokenizedTexts,
    hash_words,
    split_words,
)
from modelyard.workspace import new_scratch_path

_INDEX_FILE = "index.arrow"
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_SCAN_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
_SCAN_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
        "item_ids": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, the columns that hold their questions and answers, and the match settings.

    With ten-word windows the automaton takes about 20 bytes per byte of text, and building it takes a
    few times that, so a benchmark whose distinct fields total more than ``max_bytes`` is rejected.
    Fields that are null or have no words match nothing. Items without an id still produce matches but
    are not listed; items that share an id are listed once.
    """

    items: DataFrame
    id_col: str = "item_id"
    fields: Sequence[str] = ("text",)
    window: int = 10
    max_bytes: int = 128 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``spans`` are the maximal runs of matched words, in order, as zero-based word indices
    ``[first_word, end_word)`` and code point offsets ``[start, end)`` into the original text.
    ``n_hit`` counts their words, and ``item_ids`` lists the matching items, sorted as strings.
    A null or empty text has no words, and long texts are not truncated. An empty benchmark matches
    nothing, and an empty corpus gives no rows. Ids may be null or duplicated; other columns are ignored.
    """
    scanned = docs.select(
        col(id_col).alias("id"), _scan(benchmark, text_col).alias("scan")
    )
    n_hit = aggregate(
        "scan.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.select(
        col("id").alias(id_col),
        "scan.n_words",
        n_hit.alias("n_hit"),
        "scan.item_ids",
        "scan.spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Return the rows that match no pattern, with all their columns. Null and empty texts are kept."""
    return docs.filter(size(_scan(benchmark, text_col).spans) == 0)


class _IndexMetadata(NamedTuple):
    """Lookup tables for the automaton's word ids and pattern ids.

    A word's id is the index of its hash in ``word_hashes``. Pattern ``p`` comes from the items whose
    indices in the sorted ``item_ids`` are ``items[item_bounds[p]:item_bounds[p + 1]]``.
    """

    word_hashes: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    def ids_of(self, words: TokenizedTexts) -> np.ndarray:
        distinct_words, codes = words.distinct()
        hashes = hash_words(distinct_words)
        start, end = (
            np.searchsorted(self.word_hashes, hashes, side)
            for side in ("left", "right")
        )
        return np.where(start < end, start, UNKNOWN)[codes]

    def items_of(self, patterns: np.ndarray) -> list[str]:
        start = self.item_bounds[patterns]
        end = self.item_bounds[patterns + 1]
        return self.item_ids.take(
            np.unique(self.items[concat_ranges(start, end - start)])
        ).to_pylist()


@dataclass
class _ContaminationScanner:
    """Scans texts against the index in ``folder``, which each task memory-maps on first use."""

    folder: str

    @cached_property
    def index(self) -> tuple[Automaton, _IndexMetadata]:
        *numeric_arrays, item_ids = mmap_arrays(self.folder, _INDEX_FILE)
        *automaton_arrays, word_hashes, item_bounds, items = (
            array.to_numpy() for array in numeric_arrays
        )
        return Automaton(*automaton_arrays), _IndexMetadata(
            word_hashes, item_bounds, items, item_ids
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        automaton, metadata = self.index
        content, text_bounds = flatten_binary_array(texts)
        words = split_words(texts, ALPHANUMERIC_OR_NOT_ASCII)
        delimited_ids = np.insert(metadata.ids_of(words), words.bounds, UNKNOWN)
        matches = np.delete(
            automaton.scan(delimited_ids), words.bounds + np.arange(len(words.bounds))
        )
        results = [(n_words, [], []) for n_words in np.diff(words.bounds).tolist()]
        for row in np.unique(
            np.searchsorted(words.bounds, np.flatnonzero(matches), "right") - 1
        ):
            row_slice, (offset, end) = (
                slice(*words.bounds[row : row + 2]),
                text_bounds[row : row + 2],
            )
            starts = words.starts[row_slice] - offset
            ends = words.ends[row_slice] - offset
            patterns = matches[row_slice]
            spans = _merge_match_spans(
                automaton.length[patterns], starts, ends, content[offset:end]
            )
            results[row] = (
                len(patterns),
                spans,
                metadata.items_of(automaton.with_suffixes(patterns)),
            )
        return pa.array(results, _SCAN_ARROW_TYPE)


def _scan(benchmark: Benchmark, text_col: str) -> Column:
    spark = benchmark.items.sparkSession
    texts = F.array(*(col(name).cast("string") for name in benchmark.fields))
    fields = benchmark.items.select(
        col(benchmark.id_col).cast("string").alias("item"), explode(texts).alias("text")
    ).distinct()
    n_bytes = (
        fields.agg(F.sum(octet_length(concat_ws(" ", "item", "text")))).first()[0] or 0
    )
    if n_bytes > benchmark.max_bytes:
        raise ValueError(
            f"The benchmark has {n_bytes} bytes; raise max_bytes if there is memory for it"
        )
    index_dir = new_scratch_path(spark, "automaton")
    _write_index(fields.toArrow(), benchmark.window, index_dir)
    distribute_to_executors(spark, index_dir)
    return apply_text_udf(
        spark, _ContaminationScanner(index_dir).scan, _SCAN_SCHEMA, text_col
    )


def _write_index(fields: pa.Table, window: int, index_dir: str) -> None:
    words = split_words(fields["text"].combine_chunks(), ALPHANUMERIC_OR_NOT_ASCII)
    word_hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    lengths = np.repeat(np.minimum(n_words, window), n_windows)
    automaton, patterns = build_automaton(
        word_ids.astype(np.int32), starts, lengths, len(word_hashes)
    )

    item_ids = fields["item"].drop_null().unique().sort()
    item_indices = np.repeat(
        pc.index_in(fields["item"], item_ids).fill_null(-1).to_numpy(), n_windows
    )
    pattern_item_keys = np.sort((patterns << 32 | item_indices)[item_indices >= 0])
    item_bounds = np.searchsorted(
        pattern_item_keys, np.arange(len(automaton.length) + 1) << 32
    )
    metadata = _IndexMetadata(
        word_hashes, item_bounds, pattern_item_keys.astype(np.int32), item_ids
    )
    write_arrays(index_dir, _INDEX_FILE, automaton._asdict() | metadata._asdict())


def _merge_match_spans(
    lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray, content: np.ndarray
) -> list[tuple[int, ...]]:
    """Merge matches into spans, given each word's byte range and the length of the match ending there."""
    word_indices = np.arange(len(lengths))
    is_hit = (
        np.minimum.accumulate((word_indices + 1 - lengths)[::-1])[::-1] <= word_indices
    )
    first, end = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2).T
    )
    char_offsets = offsets_from_sizes((content & 0xC0) != 0x80)
    spans = np.column_stack(
        [first, end, char_offsets[starts[first]], char_offsets[ends[end - 1]]]
    )
    return list(map(tuple, spans.tolist()))
