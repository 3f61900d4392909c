"""Text features that distinguish prose from low-quality text, transformed to be roughly Gaussian."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from modelyard.llm.batches import flatten_binary_array, run_offsets, segment_sums
from modelyard.llm.words import build_byte_class_table, hash_windows, split_words

_BYTE_CLASSES = {
    "capitals": build_byte_class_table(rb"[A-Z]"),
    "digits": build_byte_class_table(rb"[0-9]"),
    "punctuation": build_byte_class_table(rb"[.,;:'\"()-]"),
    "exclamations": build_byte_class_table(rb"[!?]"),
    "symbols": build_byte_class_table(rb"[#$%&*+/<=>@\[\\\]^_`{|}~\x00-\x08\x0e-\x1f]"),
    "line_breaks": build_byte_class_table(rb"\n"),
}
_WORD_RATIOS = (
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
)
STATISTICS = ("words", "word_length", *_BYTE_CLASSES, *_WORD_RATIOS)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 3
# Smoothing pseudo-counts added to the ratio denominators, so that a single capital letter or
# digit does not make a very short text an outlier.
_PRIOR_BYTES = 100
_PRIOR_WORDS = 16


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    Word count and mean word length are log-transformed; the ratios use the arcsine square root transform.
    """
    content, offsets = flatten_binary_array(texts)
    raw_bytes = content.tobytes()
    byte_counts = [
        segment_sums(
            np.frombuffer(raw_bytes.translate(table), np.uint8), offsets, np.uint32
        )
        for table in _BYTE_CLASSES.values()
    ]

    words = split_words(texts)
    n_words = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    word_hashes = words.hashes()
    phrase_hashes = hash_windows(word_hashes, _PHRASE_WORDS)
    valid_phrase_idx = np.flatnonzero(
        text_idx[: len(phrase_hashes)] == text_idx[_PHRASE_WORDS - 1 :]
    )
    repeated_words, max_word_repeats = _count_repeats(word_hashes, text_idx, len(texts))
    word_counts = [
        segment_sums(word_lengths <= _SHORT_WORD_BYTES, words.bounds),
        segment_sums(word_lengths >= _LONG_WORD_BYTES, words.bounds),
        max_word_repeats,
        repeated_words,
        _count_repeats(
            phrase_hashes[valid_phrase_idx], text_idx[valid_phrase_idx], len(texts)
        )[0],
    ]

    sizes = [n_words, segment_sums(word_lengths, words.bounds) / np.maximum(n_words, 1)]
    ratios = [
        *(count / (np.diff(offsets) + _PRIOR_BYTES) for count in byte_counts),
        *(count / (n_words + _PRIOR_WORDS) for count in word_counts),
    ]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T


def _count_repeats(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-hash repeat counts, excluding first occurrences."""
    hash_bits = np.uint64(40)
    keys = np.sort(
        text_idx.astype(np.uint64) << hash_bits | hashes >> (np.uint64(64) - hash_bits)
    )
    runs = run_offsets(keys)
    repeats = np.diff(runs) - 1
    run_text_idx = (keys[runs[:-1]] >> hash_bits).astype(np.intp)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_idx, repeats)
    return np.bincount(run_text_idx, repeats, n_texts), max_repeats
