"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Text is tokenized on ASCII whitespace, with A-Z lowercased, and followed by an end-of-sequence (EOS)
token. The context of the first words is padded with start tokens. No n-grams are pruned.

The vocabulary is counted and assigned ids first. Each order then takes one shuffle, highest order
first, partitioned by the hash of the full n-gram and pre-aggregated within each task, so frequent
words or phrases cause no skew. The task that aggregates a shard writes it in the ``hash_arrays``
format and emits suffix continuation counts and context statistics for the next lower order.
Scoring memory-maps these files and needs no shuffle.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, shiftrightunsigned

from modelyard.filesystem import Folder
from modelyard.llm.batches import (
    apply_text_udf,
    concat_ranges,
    run_offsets,
    segment_sums,
    chunk_text_batches,
)
from modelyard.llm.hash_arrays import ShardedHashMap
from modelyard.llm.mapped_files import distribute_to_executors
from modelyard.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRouter,
    freeing_shuffles,
    apply_per_receiver,
    choose_num_receivers,
    decode_records,
)
from modelyard.llm.words import hash_rows, hash_windows, hash_words, split_words
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import JobOutputs, materialize, new_scratch_path, release

ENTRIES_PER_SHARD = 2**20
CHUNK_BYTES = 4 * 2**20
MAX_WAVES = 4

_METADATA_FILE = "model.json"
# Words are never empty, so the empty string is safe to use as the EOS token.
_EOS_TOKEN = b""
_START_ID, _FIRST_WORD_ID = 1, 2
# A lower-order n-gram has five counts: its continuation count (distinct preceding words) and, as a
# context, the sum of its successors' counts and how many of those are 1, 2, and 3 or more.
_LOWER_ORDER_WIDTH = 5
# Used when an order's counts of counts are too sparse or irregular to estimate discounts.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Shard statistics are the total count and the number of counts equal to 1, 2, 3, 4, and 5 or more.
_STATS_WIDTH = 6
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double"


@dataclass(frozen=True)
class KneserNeyModel:
    """The storage location and metadata of a fitted model.

    Array folders are suffixed with the model's ``tag``, so executors can hold several models at once.
    """

    folder: str
    tag: str
    order: int
    n_tokens: int
    n_types: int
    word_shards: int
    ngram_shards: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def load(cls, folder: str) -> KneserNeyModel:
        return cls(
            **Folder(folder).read_json(_METADATA_FILE) | {"folder": folder.rstrip("/")}
        )

    @cached_property
    def vocabulary(self) -> ShardedHashMap:
        """The map from each word's hash to its id and count."""
        return ShardedHashMap(
            f"{self.folder}/words-{self.tag}", self.word_shards, 2, exact=True
        )

    @cached_property
    def ngrams(self) -> dict[int, ShardedHashMap]:
        widths = {
            n: 1 if n == self.order else _LOWER_ORDER_WIDTH
            for n in range(1, self.order + 1)
        }
        folders = {n: f"{self.folder}/{n}-grams-{self.tag}" for n in widths}
        return {
            n: ShardedHashMap(folders[n], self.ngram_shards, widths[n]) for n in widths
        }

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated padded ids, each token's position and corpus count, and per-text offsets."""
        words = split_words(texts)
        unique_words, codes = words.distinct()
        vocab_entries = self.vocabulary.look_up(hash_words([*unique_words, _EOS_TOKEN]))
        token_ids, counts = vocab_entries.take(
            np.insert(codes, words.bounds[1:], len(unique_words)), axis=0
        ).T
        offsets = words.bounds + np.arange(len(texts) + 1)
        padding = (self.order - 1) * np.arange(1, len(texts) + 1)
        positions = concat_ranges(offsets[:-1] + padding, np.diff(offsets))
        ids = np.full(positions[-1] + 1, _START_ID, np.uint64)
        ids[positions] = token_ids
        return ids, positions, counts, offsets

    def score(self, texts: pa.Array) -> pa.Array:
        ids, positions, counts, offsets = self.encode(texts)
        probability = np.full(len(positions), 1 / (self.n_types + 1))
        context = np.array([self.empty_context])
        for n, discounts in enumerate(self.discounts, start=1):
            ngram_counts = self.ngrams[n].look_up(hash_windows(ids, n))
            count = ngram_counts[positions - n + 1, 0]
            discounted_count = count - np.take([0, *discounts], count, mode="clip")
            mass = discounted_count + (context[:, 1:] @ discounts) * probability
            np.divide(mass, context[:, 0], out=probability, where=context[:, 0] > 0)
            context = ngram_counts[positions - n, 1:]
        unigram_log_probs = np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
        columns = {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets, np.int64),
            "unigram_score": segment_sums(unigram_log_probs, offsets),
            "score": segment_sums(np.log10(probability), offsets),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, folder: str | None = None, text_col: str = "text"
) -> KneserNeyModel:
    """Fit a model on all texts, without truncation or deduplication; a null or empty text is just EOS.

    The model is written to ``folder``, which must be new or empty, and can be reloaded with
    :meth:`KneserNeyModel.load`. Without a folder, it lasts only for the lifetime of the application.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    folder = (
        JobOutputs(spark, folder, "kneser-ney").root
        if folder
        else new_scratch_path(spark, "ngrams")
    )
    if Folder(folder).exists(_METADATA_FILE):
        raise FileExistsError(f"{folder} holds a model already")
    texts = docs.select(col(text_col).cast("string").alias("text"))
    with freeing_shuffles(spark):
        model = _build_vocabulary(texts, folder, order)
        stats_by_order = _write_ngrams(texts, model)
    total, n1, n2, *n3_plus = stats_by_order[0]
    model = replace(
        model,
        discounts=[estimate_discounts(*stats[1:5]) for stats in stats_by_order],
        empty_context=[total, n1, n2, sum(n3_plus)],
    )
    Folder(folder).write_json(_METADATA_FILE, asdict(model))
    return model


def score_texts(
    docs: DataFrame,
    model: KneserNeyModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each input row.

    ``score`` is the text's log10 probability, and ``unigram_score`` is the same under an add-one
    smoothed unigram baseline. All out-of-vocabulary words map to one unknown token, so a model fitted
    on an empty corpus scores every text 0. A null or empty text has one token. Ids may be null or
    duplicated; other columns are ignored.
    """
    spark = docs.sparkSession
    for hash_map in (model.vocabulary, *model.ngrams.values()):
        distribute_to_executors(spark, hash_map.folder)
    broadcast_model = spark.sparkContext.broadcast(replace(model))
    scores = apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.score(texts),
        _SCORES_SCHEMA,
        text_col,
        CHUNK_BYTES,
    )
    scored = docs.select(col(id_col).alias("id"), scores.alias("scores"))
    perplexity = F.pow(10.0, -col("scores.score") / col("scores.n_tokens"))
    return scored.select(
        col("id").alias(id_col), "scores.*", perplexity.alias("perplexity")
    )


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the counts of counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    adjacent_pairs = enumerate(pairwise(counts_of_counts), start=1)
    discounts = [
        count - (count + 1) * scale * n_next / n_current
        for count, (n_current, n_next) in adjacent_pairs
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _build_vocabulary(texts: DataFrame, folder: str, order: int) -> KneserNeyModel:
    spark = texts.sparkSession
    counts = map_batches(texts, _count_words, "word bigint, n bigint")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_tokens, n_types = counts.agg(coalesce(F.sum("n"), lit(0)), F.count("*")).first()
    shard_counts = [
        choose_num_receivers(spark, size, ENTRIES_PER_SHARD)
        for size in (n_types, n_tokens)
    ]
    model = KneserNeyModel(
        folder, uuid.uuid4().hex, order, n_tokens, n_types, *shard_counts, [], []
    )
    shard_id = (shiftrightunsigned("word", 1) % model.word_shards).cast("int")
    sharded = _pad_shards(counts.withColumn("receiver", shard_id), model.word_shards)
    written = apply_per_receiver(
        sharded, model.word_shards, partial(_write_vocabulary_shard, model), "n bigint"
    )
    written.agg(F.sum("n")).collect()
    release(counts)
    distribute_to_executors(spark, model.vocabulary.folder)
    return model


def _count_words(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, CHUNK_BYTES):
        unique_words, codes = split_words(chunk["text"]).distinct()
        counts = np.append(np.bincount(codes, minlength=len(unique_words)), len(chunk))
        yield pa.record_batch(
            {
                "word": hash_words([*unique_words, _EOS_TOKEN]).view(np.int64),
                "n": counts,
            }
        )


def _write_vocabulary_shard(model: KneserNeyModel, words: pa.Table) -> pa.Table:
    """Write a vocabulary shard, assigning ids by descending count so they are small and cheap to shuffle."""
    shard = words["receiver"][0].as_py()
    words = words.drop_null()
    hashes = words["word"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(hashes)
    counts = words["n"].to_numpy()[sort_indices]
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    ids = _FIRST_WORD_ID + ranks * model.word_shards + shard
    model.vocabulary.write_shard(
        shard, hashes[sort_indices], np.array([ids, counts], np.uint64)
    )
    return pa.table({"n": [len(ids)]})


def _write_ngrams(texts: DataFrame, model: KneserNeyModel) -> list[list[int]]:
    """Write the arrays for all orders and return their count statistics, lowest order first.

    Each order's output is materialized, so losing an executor does not recompute a finished order.
    The output is then shuffled in waves, so that two full copies are never on disk at once.
    """
    n_shards = model.ngram_shards
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    router = ShuffleRouter.to(n_shards)
    message_dfs = [
        map_batches(texts, partial(_count_ngrams, model, router), MESSAGE_SCHEMA)
    ]
    stats_by_order = []
    shard_stats = from_json(col("note").cast("string"), "array<bigint>")
    for n in range(model.order, 0, -1):
        n_waves = (
            1
            if n == model.order
            else min(MAX_WAVES, math.ceil(n_shards / (MAX_WAVES * n_cores)))
        )
        sharded = _pad_shards(reduce(DataFrame.union, message_dfs), n_shards)
        output_dfs = []
        for wave in router.in_waves(sharded, n_waves):
            wave_output = router.deliver(
                wave, partial(_finalize_shard, model, router, n), MESSAGE_SCHEMA
            )
            output_dfs.append(
                materialize(wave_output, "lower-counts", compression="none")
            )
        release(*message_dfs)
        message_dfs = output_dfs
        sums = (F.sum(shard_stats[i]) for i in range(_STATS_WIDTH))
        stats_by_order.insert(
            0, list(reduce(DataFrame.union, message_dfs).agg(*sums).first())
        )
    release(*message_dfs)
    return stats_by_order


def _pad_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add a placeholder row per shard so that a file is written even for empty shards."""
    shards = rows.sparkSession.range(n_shards, numPartitions=1)
    return rows.unionByName(
        shards.select(col("id").cast("int").alias("receiver")), True
    )


def _count_ngrams(
    model: KneserNeyModel, post: ShuffleRouter, batches: Batches
) -> Batches:
    for chunk in chunk_text_batches(batches, CHUNK_BYTES):
        ids, positions, _, _ = model.encode(chunk["text"])
        ngrams = np.ones((model.order + 1, len(positions)), np.uint64)
        for i in range(model.order):
            ngrams[i] = ids[positions - model.order + 1 + i]
        yield from post.address(
            *_partition_by_shard(ngrams, model.order, model)
        ).to_batches()


def _finalize_shard(
    model: KneserNeyModel, post: ShuffleRouter, n: int, mail: pa.Table
) -> pa.Table:
    """Aggregate and write one shard of order ``n``; return its statistics and the counts for ``n - 1``."""
    shard = mail["receiver"][0].as_py()
    hash_map = model.ngrams[n]
    keys, ngrams = _aggregate_ngrams(decode_records(mail, n + hash_map.width), n)
    hash_map.write_shard(shard, keys, ngrams[n:])

    ngrams = ngrams[: n + 1].compress(ngrams[n] > 0, axis=1)
    counts = ngrams[n].astype(np.int64)
    stats = np.bincount(np.minimum(counts, _STATS_WIDTH - 1), minlength=_STATS_WIDTH)
    stats[0] = counts.sum()
    stats_messages = [(shard, json.dumps(stats.tolist()).encode())]
    if n == 1:
        return post.address(keys[:0], [], stats_messages)
    lower_ngrams = np.zeros(
        (n - 1 + _LOWER_ORDER_WIDTH, 2 * len(counts)), _min_safe_dtype(ngrams)
    )
    suffixes, contexts = np.hsplit(lower_ngrams, 2)
    suffixes[: n - 1], suffixes[n - 1] = ngrams[1:n], 1
    contexts[: n - 1], contexts[n] = ngrams[: n - 1], counts
    contexts[n + 1 :] = [counts == 1, counts == 2, counts > 2]
    return post.address(
        *_partition_by_shard(lower_ngrams, n - 1, model), stats_messages
    )


def _min_safe_dtype(ngrams: np.ndarray) -> np.dtype:
    """Return the smallest dtype that fits every id and any sum of the counts in the last row."""
    return np.min_scalar_type(max(ngrams.max(initial=0), ngrams[-1].sum()))


def _aggregate_ngrams(ngrams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and summed counts per distinct n-gram.

    ``ngrams`` has one column per n-gram: ``n`` rows of word ids followed by rows of counts.
    """
    keys = hash_rows(ngrams[:n])
    sort_indices = np.argsort(keys)
    runs = run_offsets(keys[sort_indices])
    first_indices = sort_indices[runs[:-1]]
    aggregated = np.empty((len(ngrams), len(first_indices)), ngrams.dtype)
    for i, row in enumerate(ngrams):
        is_id = i < n
        aggregated[i] = (
            row[first_indices] if is_id else _sum_runs(row[sort_indices], runs)
        )
    return keys[first_indices], aggregated


def _sum_runs(counts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(counts, dtype=np.int64)[runs[1:] - 1], prepend=0)


def _partition_by_shard(
    ngrams: np.ndarray, n: int, model: KneserNeyModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and the aggregated n-grams, both sorted by shard."""
    keys, ngrams = _aggregate_ngrams(ngrams, n)
    shards = model.ngrams[n].shard_of(keys)
    # Sort by first word within each shard so that the shuffle messages compress better.
    sort_indices = np.argsort(shards << np.uint64(40) | ngrams[0])
    return shards[sort_indices], ngrams.take(sort_indices, axis=1)
