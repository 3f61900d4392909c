"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is normalized to lowercase letters, with each run of other characters replaced by one space.
N-grams are hashed into a fixed number of buckets, so model size is independent of corpus size.
The model is a matrix of log-probabilities, one row per language, that is broadcast for scoring.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from modelyard.llm.batches import (
    offsets_from_sizes,
    apply_text_udf,
    group_indices_by_value,
    segment_sums,
    chunk_text_batches,
)
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 2**20
# Noise characters fill more buckets as a corpus grows, so a language's rarest buckets, up to this
# fraction of its n-grams, are treated as out-of-vocabulary (OOV) for that language.
OUTLIER_FRACTION = 0.002

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# No n-gram hashes to this bucket. It holds the text count during fitting and has zero weight afterwards.
_RESERVED_BUCKET = 0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, n_letters bigint, strangeness double"
)


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 18

    @property
    def width(self) -> int:
        return 2**self.bits + 1

    def buckets(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each n-gram length, the bucket of the n-gram starting at each character.

        With ``offsets`` as row pointers, these are the column indices of a sparse (CSR) count matrix.
        """
        hashes = np.zeros(len(characters), np.uint32)
        for shift in range(self.longest):
            shifted = characters[shift:]
            hashes[: len(shifted)] += shifted
            hashes *= _GOLDEN_RATIO
            buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp) + 1
            for distance_from_end in range(1, shift + 1):
                buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
                    _RESERVED_BUCKET
                )
            yield buckets


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: sorted languages, their log-priors, and a row of log P(bucket | language) each.

    ``unfamiliar`` masks the buckets that are OOV for every language. ``novelty`` is, per language, the
    OOV rate expected among a new text's longest n-grams due to limited training data alone.
    """

    hashing: NgramHashing
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    unfamiliar: np.ndarray
    novelty: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        characters, offsets, n_letters = _normalize_texts(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, excess_oov_rate = np.zeros((2, len(texts)))
        if self.languages:
            log_joint = np.tile(self.log_priors[:, None], len(texts))
            for buckets in self.hashing.buckets(characters, offsets):
                for total, weights in zip(
                    log_joint, self.log_probabilities, strict=True
                ):
                    total += segment_sums(weights.take(buckets), offsets)
            excess_oov_rate = self._strangeness(
                buckets, offsets, log_joint.argmax(axis=0)
            )
            has_letters = n_letters > 0
            log_joint = log_joint[:, has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        columns = [pa.array(labels, pa.string()), scores, n_letters, excess_oov_rate]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "n_letters", "strangeness"]
        )

    def _strangeness(
        self, buckets: np.ndarray, offsets: np.ndarray, lang_indices: np.ndarray
    ) -> np.ndarray:
        """Return the OOV rate of each text's longest n-grams, minus the expected rate and a sampling margin.

        The margin is an upper bound on two standard errors, so one unusual word does not reject a short text.
        """
        n_grams = np.maximum(np.diff(offsets) - self.hashing.longest + 1, 1)
        oov_rate = (
            segment_sums(self.unfamiliar.take(buckets), offsets, np.int64) / n_grams
        )
        return oov_rate - self.novelty[lang_indices] - 1 / np.sqrt(n_grams)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on all labelled texts that contain a letter, without truncation or deduplication.

    Counts are pre-aggregated within each task, so a dominant language causes no skew.
    If there are no such texts, the model has no languages. Raises ``ValueError`` if there are so
    many languages that the matrix would exceed ``MAX_MODEL_BYTES``.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    ).dropna()
    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, hashing),
        "lang string, bucket bigint, n bigint",
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts_by_lang = totals.groupBy("lang").agg(
        collect_list(struct("bucket", "n")).alias("cells")
    )
    counts_by_lang = materialize(counts_by_lang, "language-counts")
    n_languages = counts_by_lang.count()
    if n_languages * hashing.width * 4 > MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_languages} languages need fewer than {hashing.bits} bucket bits"
        )

    table = counts_by_lang.toArrow().sort_by("lang")
    counts = np.zeros((n_languages, hashing.width), np.float32)
    for row, cells in zip(counts, table["cells"], strict=True):
        row[cells.values.field("bucket").to_numpy()] = cells.values.field(
            "n"
        ).to_numpy()
    n_texts = counts[:, _RESERVED_BUCKET].astype(float)
    counts[:, _RESERVED_BUCKET] = 0
    oov_mask = np.arange(hashing.width) != _RESERVED_BUCKET
    expected_oov_rate = np.zeros(n_languages)
    for lang_index, row in enumerate(counts):
        sorted_counts = np.sort(row)
        cumulative_counts = np.cumsum(sorted_counts, dtype=float)
        oov_mask &= (
            row
            < sorted_counts[
                np.searchsorted(
                    cumulative_counts, OUTLIER_FRACTION * cumulative_counts[-1]
                )
            ]
        )
        # Good-Turing estimate, assuming that all singleton n-grams have the maximum length.
        expected_oov_rate[lang_index] = (
            hashing.longest * np.count_nonzero(row == 1) / cumulative_counts[-1]
        )
    # Buckets unseen in every language keep weight 0; otherwise they would favour low-resource languages.
    seen = counts.any(axis=0)
    for row in counts:
        smoothed = row[seen].astype(float) + smoothing
        row[seen] = np.log(smoothed / smoothed.sum())
    log_priors = np.log(n_texts / n_texts.sum())
    return LanguageModel(
        hashing,
        table["lang"].to_pylist(),
        log_priors,
        counts,
        oov_mask,
        expected_oov_rate,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``lang_pred``, its posterior ``score`` and ``n_letters`` for each input row.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Ties go to the language that sorts first. Ids may be null or duplicated;
    other columns are ignored.
    """
    predicted = docs.select(
        col(id_col).alias("id"), _predict(docs, model, text_col).alias("p")
    )
    return predicted.select(
        col("id").alias(id_col), "p.lang_pred", "p.score", "p.n_letters"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
    max_excess_oov_rate: float = 0.2,
) -> DataFrame:
    """Keep the rows in one of ``languages`` (default: any language in the model), with all their columns.

    The posterior only compares known languages, so a text is also dropped if its rate of n-grams that
    are OOV for all of them exceeds the expected rate by more than ``max_excess_oov_rate``.
    Texts without letters are always dropped. A model with no languages drops nothing else.
    """
    prediction = _predict(docs, model, text_col)
    is_accepted = prediction.n_letters > 0
    if model.languages:
        allowed_languages = model.languages if languages is None else list(languages)
        is_accepted &= prediction.lang_pred.isin(allowed_languages) & (
            prediction.score >= min_score
        )
        is_accepted &= prediction.strangeness <= max_excess_oov_rate
    return docs.filter(is_accepted)


def _predict(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        text_col,
    )


def _count_ngrams(hashing: NgramHashing, batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(hashing.width, np.int64))
    for chunk in chunk_text_batches(batches):
        languages = chunk["lang"].dictionary_encode()
        for code, row_indices in group_indices_by_value(languages.indices.to_numpy()):
            characters, offsets, n_letters = _normalize_texts(
                chunk["text"].take(row_indices)
            )
            lang_counts = counts[languages.dictionary[code].as_py()]
            for buckets in hashing.buckets(characters, offsets):
                lang_counts[1:] += np.bincount(buckets, minlength=hashing.width)[1:]
            lang_counts[_RESERVED_BUCKET] += np.count_nonzero(n_letters)
    for language, lang_counts in counts.items():
        if lang_counts[_RESERVED_BUCKET]:
            nonzero_buckets = np.flatnonzero(lang_counts)
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "n": lang_counts[nonzero_buckets],
                }
            )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the letter mask and normalization table by code point. Combining marks are word characters."""
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    char_map = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(char_map))))
    ):
        if category[0] in "LM":
            is_letter[code_point] = category[0] == "L"
            char_map[code_point] = ord(chr(code_point).lower()[0])
    return is_letter, char_map


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized texts as concatenated code points, with their offsets and letter counts."""
    is_letter, char_map = _character_tables()
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in encoded]
    offsets = offsets_from_sizes([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    characters = char_map.take(code_points)
    keep_mask = characters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    n_letters = segment_sums(is_letter.take(code_points), offsets, np.int64)
    return (
        characters[keep_mask],
        offsets_from_sizes(segment_sums(keep_mask, offsets, np.int64)),
        n_letters,
    )
