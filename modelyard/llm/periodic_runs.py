"""Detect and collapse periodic runs, i.e. consecutive repetitions of a word sequence.

Every word in a run occurs at least once per repeat, so a word with too few occurrences in a segment
cannot be part of a run there and splits the segment. Splitting is applied recursively until each
segment is too short or has no rare words, which eliminates ordinary prose. The remaining candidates
are compared with themselves at every lag. All processing is map-side, with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from modelyard.llm.batches import (
    offsets_from_sizes,
    flatten_binary_array,
    apply_text_udf,
    concat_ranges,
    run_offsets,
)
from modelyard.llm.words import TokenizedTexts, hash_rows, split_words

_SCAN_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, shorter string"
_RUN_ARROW_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_ARROW_TYPE), "shorter": pa.string()}
)
_BLOCKS_PER_BATCH = 2**18
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("A run must have at least one word and two repeats")

    def matches_needed(self, lags: np.ndarray) -> np.ndarray:
        """Return, per lag, how many consecutive words must equal the word that many positions later."""
        return np.maximum(self.min_words, self.min_repeats * lags) - lags


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_periodic_runs(
    docs: DataFrame,
    settings: RunSettings = RunSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_words``, ``runs`` and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is
    ``(start, length, period)``: a maximal span whose smallest period is ``period``.
    Runs may overlap or nest, and are sorted by start and then period.
    ``collapsed`` is the text with every word after the first period of any run removed, along with
    its leading whitespace.

    Null or empty text has no words and is returned unchanged. Long texts are scanned in full, in
    near-linear time. Ids may be null or duplicated, other columns are ignored, and empty input
    gives an empty result.
    """
    scanned_df = docs.select(
        col(id_col), col(text_col), _scan(docs, settings, text_col)
    )
    collapsed = coalesce("scan.shorter", "text").alias("collapsed")
    output_cols = (col("id").alias(id_col), "scan.n_words", "scan.runs", collapsed)
    return scanned_df.toDF("id", "text", "scan").select(*output_cols)


def collapse_periodic_runs(
    docs: DataFrame, settings: RunSettings = RunSettings(), text_col: str = "text"
) -> DataFrame:
    """Collapse runs in ``text_col`` as in :func:`find_periodic_runs`, keeping all rows and columns."""
    return docs.withColumn(
        text_col, coalesce(_scan(docs, settings, text_col).shorter, col(text_col))
    )


def scan_texts(texts: pa.Array, settings: RunSettings = RunSettings()) -> pa.Array:
    """Return each text's word count, runs and collapsed text (null if it has no runs)."""
    words, (text_bytes, text_bounds) = split_words(
        texts, lower=False
    ), flatten_binary_array(texts)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    word_counts = np.diff(words.bounds)
    results = []
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        runs = sorted(_find_text_runs(word_ids[start:end], settings))
        collapsed = (
            _remove_repeats(text_bytes, text_bounds[row : row + 2], words, start, runs)
            if runs
            else None
        )
        results.append((word_counts[row], runs, collapsed))
    return pa.array(results, _SCAN_ARROW_TYPE)


def find_candidate_segments(
    word_ids: np.ndarray, settings: RunSettings
) -> Iterator[tuple[int, int]]:
    """Yield maximal segments ``[start, end)`` that are long enough for a run and contain no rare word.

    The first split, which eliminates most words, is vectorized over the whole text. After that, each
    segment is scanned from both ends and only the shorter side of a split is recounted, so each word
    is counted O(log n) times in the worst case.
    """
    _, inverse, counts = np.unique(word_ids, return_inverse=True, return_counts=True)
    pending = _true_run_bounds(
        counts[inverse] >= settings.min_repeats, settings.min_words
    )
    words = word_ids.tolist() if pending else []
    while pending:
        start, end = pending.pop()
        counts, offset = Counter(words[start:end]), 0
        while end - start >= settings.min_words:
            left, right = start + offset, end - 1 - offset
            if left > right:
                yield start, end
                break
            if counts[words[left]] < settings.min_repeats:
                pending.append((start, left))
                counts.subtract(words[start : left + 1])
                start, offset = left + 1, 0
            elif counts[words[right]] < settings.min_repeats:
                pending.append((right + 1, end))
                counts.subtract(words[right:end])
                end, offset = right, 0
            else:
                offset += 1


def _scan(docs: DataFrame, settings: RunSettings, text_col: str) -> Column:
    return apply_text_udf(
        docs.sparkSession,
        partial(scan_texts, settings=settings),
        _SCAN_SCHEMA,
        text_col,
    )


def _find_text_runs(word_ids: np.ndarray, settings: RunSettings) -> Iterator[Run]:
    for start, end in find_candidate_segments(word_ids, settings):
        yield from (
            run._replace(start=start + run.start)
            for run in _lag_scan(word_ids[start:end], settings)
        )


def _lag_scan(word_ids: np.ndarray, settings: RunSettings) -> Iterator[Run]:
    """Yield a segment's runs. Lags ascend, so spans inside a known run have a smaller period and are skipped."""
    max_run_end = np.zeros(len(word_ids), np.int64)
    for lag, min_matches, start, end in _find_recurring_blocks(word_ids, settings):
        if end - start >= lag and max_run_end[start] >= end + lag:
            continue
        low = max(0, start - min_matches)
        high = min(len(word_ids) - lag, end + min_matches)
        for match_start, match_end in _true_run_bounds(
            word_ids[low:high] == word_ids[low + lag : high + lag], min_matches
        ):
            match_start = low + match_start
            match_end = low + match_end
            if (
                match_start < end
                and match_end > start
                and max_run_end[match_start] < match_end + lag
            ):
                covered = max_run_end[match_start : match_end + lag]
                np.maximum(covered, match_end + lag, out=covered)
                yield Run(match_start, match_end + lag - match_start, lag)


def _find_recurring_blocks(
    word_ids: np.ndarray, settings: RunSettings
) -> Iterator[list[int]]:
    """Yield ``[lag, min_matches, start, end]`` for spans of blocks whose hashes match at ``lag``, by ascending lag.

    Blocks are half the required match length, so every qualifying match contains a full block. A rolling
    hash compares a block in O(1), giving O(n log n) over all lags. Hash matches may be false positives.
    """
    powers = np.cumprod(np.full(len(word_ids), _HASH_BASE))
    prefix_sums = np.cumulative_sum(
        hash_rows([word_ids.astype(np.uint64)]) * powers, include_initial=True
    )
    lags = np.arange(1, len(word_ids) // settings.min_repeats + 1)
    block_counts = (len(word_ids) - lags) // ((settings.matches_needed(lags) + 1) // 2)
    for batch_start, batch_end in pairwise(
        run_offsets(offsets_from_sizes(block_counts)[:-1] // _BLOCKS_PER_BATCH)
    ):
        lag = np.repeat(
            lags[batch_start:batch_end], block_counts[batch_start:batch_end]
        )
        min_matches = settings.matches_needed(lag)
        block_size = (min_matches + 1) // 2
        start = concat_ranges(0, block_counts[batch_start:batch_end]) * block_size
        end = start + block_size
        is_match = (prefix_sums[end] - prefix_sums[start]) * powers[
            lag - 1
        ] == prefix_sums[end + lag] - prefix_sums[start + lag]
        continues_span = is_match[:-1] & is_match[1:] & (start[1:] > 0)
        is_first = is_match & ~np.append(False, continues_span)
        is_last = is_match & ~np.append(continues_span, False)
        yield from np.column_stack(
            [lag[is_first], min_matches[is_first], start[is_first], end[is_last]]
        ).tolist()


def _true_run_bounds(mask: np.ndarray, min_length: int) -> list:
    """Return the ``[start, end)`` bounds of each span of at least ``min_length`` consecutive True values."""
    gaps = np.concatenate([[-1], np.flatnonzero(~mask), [len(mask)]])
    long_spans = np.flatnonzero(gaps[1:] - gaps[:-1] > min_length)
    return list(
        zip((gaps[long_spans] + 1).tolist(), gaps[long_spans + 1].tolist(), strict=True)
    )


def _remove_repeats(
    text_bytes: np.ndarray,
    bounds: np.ndarray,
    words: TokenizedTexts,
    first_word: int,
    runs: list[Run],
) -> str:
    """Decode the byte range ``bounds`` of ``text_bytes``, keeping only the first period of each run."""
    word_ends, (cursor, text_end), parts = words.ends[first_word:], bounds, []
    deletions = sorted(
        (word_ends[start + period - 1], word_ends[start + length - 1])
        for start, length, period in runs
    )
    for delete_start, delete_end in [*deletions, (text_end, text_end)]:
        parts.append(text_bytes[cursor:delete_start])
        cursor = max(cursor, delete_end)
    return b"".join(parts).decode(errors="replace")
