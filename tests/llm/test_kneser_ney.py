import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from modelyard.llm import kneser_ney, mapped_files, parcels, queries
from modelyard.llm.hash_arrays import ShardedHashMap
from modelyard.llm.kneser_ney import KneserNeyModel, fit_kneser_ney, score_texts
from tests.llm.support import documents, edge_case_rows
from tests.support.comparison import collect_by_key, rows
from tests.support.failures import inject_one_failure
from tests.support.tables import read_records


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, count) for count in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1, 1.5]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + tokens(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def zipf_texts(seed, count):
    rng = random.Random(seed)
    words = [f"W{rank}" for rank in range(300)]
    weights = [1 / (1 + rank) for rank in range(300)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 40)))
        for _ in range(count)
    ]


def test_scoring_query_matches_reference_model(spark, tiny_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(tiny_dir, "documents")}
    train_texts = {
        id_: text
        for id_, text in texts.items()
        if zlib.crc32(str(id_).encode()) % 7 != 2
    }
    counts = Counter(token for text in train_texts.values() for token in tokens(text))
    reference = ReferenceKneserNey(train_texts.values(), 3)
    total = counts.total()
    results_by_id = collect_by_key(
        queries.language_model_scores(spark, tiny_dir), "doc_id"
    )
    assert results_by_id.keys() == texts.keys()
    for doc_id, row in results_by_id.items():
        token_counts = [counts[token] for token in tokens(texts[doc_id])]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            doc_id not in train_texts,
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            total,
        )
        assert row[5:7] == pytest.approx(
            (base_score, reference.score(texts[doc_id])), rel=1e-10
        )
    held_out = [row for row in results_by_id.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_saved_model_matches_reference_after_task_failure(spark, out_dir, order):
    train_texts = zipf_texts(0, 150)
    test_texts = [*zipf_texts(1, 30), "never seen w1"]
    reference = ReferenceKneserNey(train_texts, order)
    context = (b"w0",) * (order - 1)
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    docs_df = documents(spark, enumerate(train_texts)).select("text")
    fit_kneser_ney(inject_one_failure(docs_df), order, out_dir)
    scored_df = score_texts(
        documents(spark, enumerate(test_texts)), KneserNeyModel.load(out_dir)
    )
    scores = [score for _, score in rows(scored_df.select("doc_id", "score"))]
    assert scores == pytest.approx(list(map(reference.score, test_texts)), rel=1e-10)
    with pytest.raises(FileExistsError):
        fit_kneser_ney(docs_df, order, out_dir)


def test_sharded_fit_with_multiple_waves_and_multistage_shuffle_matches_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "ENTRIES_PER_SHARD", 450)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    texts = zipf_texts(0, 150)
    docs_df = documents(spark, enumerate(texts))
    model = fit_kneser_ney(docs_df)
    scores = [
        score
        for _, score in rows(score_texts(docs_df, model).select("doc_id", "score"))
    ]
    assert model.ngram_shards > kneser_ney.MAX_WAVES
    assert scores == pytest.approx(
        list(map(ReferenceKneserNey(texts, 3).score, texts)), rel=1e-10
    )


def test_edge_case_rows(spark):
    input_rows = edge_case_rows()
    docs_df = documents(spark, input_rows)
    reference = ReferenceKneserNey([text for _, text in input_rows], 3)
    results = score_texts(docs_df, fit_kneser_ney(docs_df)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    for row in results:
        text = dict(input_rows)[row.doc_id]
        assert row.n_tokens == row.n_known == len(tokens(text))
        assert row.score == pytest.approx(reference.score(text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "two words")])
    model = fit_kneser_ney(docs_df.limit(0))
    assert rows(score_texts(docs_df, model)) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert rows(score_texts(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("count", [0, 1, 50_000])
@pytest.mark.parametrize("exact", [False, True])
def test_sharded_hash_map_finds_only_stored_keys(tmp_path, count, exact):
    rng = np.random.default_rng(count)
    keys = np.sort(rng.integers(2**64, size=count, dtype=np.uint64))
    counts = rng.integers(1, [[4], [2**40]], (2, count), dtype=np.uint64)
    hash_map = ShardedHashMap(str(tmp_path), 3, 2, exact)
    for shard in range(3):
        shard_mask = hash_map.shard_of(keys) == shard
        hash_map.write_shard(shard, keys[shard_mask], counts[:, shard_mask])
    missing_keys = np.append(
        rng.integers(2**64, size=999, dtype=np.uint64), np.uint64([0, 2**64 - 1])
    )
    assert (hash_map.look_up(keys) == counts.T).all() and not hash_map.look_up(
        missing_keys
    ).any()


def test_shards_are_cached_across_chunks_when_storage_does_not_support_mmap(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(mapped_files, "is_mounted", lambda path: False)
    docs_df = documents(spark, enumerate(zipf_texts(0, 40)))
    model = fit_kneser_ney(docs_df, 2, out_dir)
    single_chunk_rows = rows(score_texts(docs_df, model))
    # Deliberately truncate the shard files so that any further read from storage would fail.
    for shard_path in Path(out_dir).rglob("*.arrow"):
        shard_path.write_bytes(b"")
    monkeypatch.setattr(kneser_ney, "CHUNK_BYTES", 1)
    assert rows(score_texts(docs_df, KneserNeyModel.load(out_dir))) == single_chunk_rows
