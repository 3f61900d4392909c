"""Encode texts as token ids using a tokenizer saved with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from modelyard.filesystem import Folder
from modelyard.llm.batches import offsets_from_sizes, flatten_binary_array
from modelyard.llm.words import split_words

ID_TYPE = np.dtype("<u4")
MEMO_BYTES = 32 * 2**20

_CACHE_BATCHES = 256
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
# Uncached words are encoded in batches, joined into one line by a separator that is rare in real text.
_WORDS_PER_LINE = 128
_SEPARATOR = "^"


class TextEncoder:
    """A broadcastable tokenizer that appends ``end_id`` to each text's token ids.

    Set ``word_by_word`` for a tokenizer that drops whitespace and never merges across it. Each
    worker then caches token ids per word, which produces the same ids much faster.
    """

    def __init__(
        self, folder: str, file_name: str, end_id: int, word_by_word: bool = False
    ):
        self.definition = Folder(folder).read(file_name).decode()
        self.end_id = end_id
        self.word_by_word = word_by_word
        self._memo: list[pa.RecordBatch] = []

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark gives each task one core, so a thread pool in every worker would oversubscribe the CPUs.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text.

        Texts are not truncated, and null text is treated as empty.
        """
        ids, offsets = (
            self._by_word(texts) if self.word_by_word else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _separator_ids(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(encoded), offsets_from_sizes(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, lower=False)
        dict_array = words.values.dictionary_encode()
        encoded = self._recall(dict_array.dictionary.cast(pa.binary())).cast(
            pa.large_binary()
        )
        content, offsets = flatten_binary_array(encoded.take(dict_array.indices))
        return content.view(ID_TYPE), offsets[words.bounds] // ID_TYPE.itemsize

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding cache misses. Eviction is FIFO."""
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        word_idx = pc.index_in(cache["word"], words)
        hits = word_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        lines = batched(
            words.take(misses).to_numpy(zero_copy_only=False), _WORDS_PER_LINE
        )
        new_ids = pa.array(
            [ids for line in lines for ids in self._encode_words(line)], pa.binary()
        )
        if len(misses):
            self._memo.append(
                pa.record_batch([words.take(misses), new_ids], _CACHE_SCHEMA)
            )
        while (
            sum(batch.nbytes for batch in self._memo) > MEMO_BYTES
            or len(self._memo) > _CACHE_BATCHES
        ):
            del self._memo[0]
        ids = pa.concat_arrays(
            [*cache["ids"].filter(word_idx.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's token ids, encoding words individually if the separator id is ambiguous."""
        ids = self._ids(
            f" {_SEPARATOR} ".encode().join([*words, b""]).decode(errors="replace")
        )
        if len(self._separator_ids) == 1:
            ends = np.flatnonzero(ids == self._separator_ids).tolist()
            if len(ends) == len(words):
                return [
                    ids[prev_end + 1 : end].tobytes()
                    for prev_end, end in pairwise([-1, *ends])
                ]
        return [self._ids(word.decode(errors="replace")).tobytes() for word in words]
