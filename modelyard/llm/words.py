"""Tokenize batches of texts into words, and hash words and n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from modelyard.llm.batches import binary_array, offsets_from_sizes, flatten_binary_array

# The multipliers of the SplitMix64 generator's output function.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = build_byte_class_table(rb"[^ \t-\r]")
ALPHANUMERIC_OR_NOT_ASCII = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the vocabulary of distinct words and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        return hash_words(vocabulary)[indices]


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split each text into runs of ``word_bytes``, lowercasing A-Z if ``lower``. Null texts have no words."""
    content, offsets = flatten_binary_array(texts)
    raw = content.tobytes().lower() if lower else content.tobytes()
    in_word = np.frombuffer(raw.translate(word_bytes), bool)
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = binary_array(
        np.frombuffer(raw, np.uint8)[in_word], offsets_from_sizes(ends - starts)
    )
    return TokenizedTexts(values, np.searchsorted(starts, offsets), starts, ends)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_rows(columns: Iterable[np.ndarray], seed: int = 1) -> np.ndarray:
    """Return a 64-bit hash of each row of unsigned integer columns. The hash depends on column order."""
    hashes = np.array([seed], np.uint64) * _HASH_MULTIPLIERS[1]
    for column in columns:
        hashes = hashes + column
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by window start."""
    num_windows = max(0, len(hashes) - width + 1)
    return hash_rows(hashes[offset : offset + num_windows] for offset in range(width))
