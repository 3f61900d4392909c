import random
import re
from collections import defaultdict

import numpy as np
import pytest

from modelyard.llm import queries, queries_sql
from modelyard.llm.automaton import UNKNOWN, build_automaton
from modelyard.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from modelyard.session import create_local_df
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.comparison import assert_matches_sql, rows


def items(spark, pairs):
    return with_clashing_columns(
        create_local_df(spark, pairs, "item_id bigint, text string")
    )


def test_decontamination_query_matches_sql(spark, sample_dir):
    result_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_HITS_SQL, sample_dir)


def test_span_offsets_refer_to_original_text(spark):
    quiz = [(9, "Which café is oldest?", "the blue one"), (10, None, "is OLDEST")]
    quiz = create_local_df(
        spark, quiz, "item_id bigint, question string, answer string"
    )
    text = "Ünï 😀 said: WHICH\n café -- is oldest?! Not CAFÉ; bathe blue one. The-blue_one"
    benchmark = Benchmark(quiz, fields=("question", "answer"))
    (result,) = find_contamination(documents(spark, [(1, text)]), benchmark).collect()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHICH\n café -- is oldest",
        "The-blue_one",
    ]
    assert (result.n_words, result.n_hit, result.item_ids) == (15, 7, ["10", "9"])


def test_nested_patterns_match_brute_force(spark):
    rng = random.Random(2)
    texts, fields = (
        [rng.choices("abcd", k=rng.randint(0, max_length)) for _ in range(count)]
        for count, max_length in ((60, 40), (12, 7))
    )
    expected = []
    for doc_id, words in enumerate(texts):
        hits = {
            (item_id, pos + offset)
            for item_id, field in enumerate(fields)
            for start in range(max(1, len(field) - 3))
            for pos in range(len(words))
            for offset in range(min(4, len(field)))
            if words[pos : pos + min(4, len(field))] == field[start : start + 4]
        }
        item_ids = sorted({str(item_id) for item_id, _ in hits})
        expected.append(
            (doc_id, len(words), len({word_idx for _, word_idx in hits}), item_ids)
        )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    items_df = items(spark, enumerate(map(" ".join, fields)))
    benchmark = Benchmark(items_df, window=4)
    assert [row[:4] for row in rows(find_contamination(docs_df, benchmark))] == expected
    clean_ids = [(doc_id,) for doc_id, _, n_hit, _ in expected if not n_hit]
    assert rows(drop_contaminated(docs_df, benchmark).select("doc_id")) == clean_ids
    with pytest.raises(ValueError, match="max_bytes"):
        find_contamination(docs_df, Benchmark(items_df, max_bytes=50))


@pytest.mark.parametrize("longest", [1, 3, 9, 150])
def test_automaton_finds_longest_match_at_each_position(longest):
    rng = np.random.default_rng(longest)
    words = rng.integers(3, size=900, dtype=np.int32)
    lengths = rng.integers(longest // 2, longest, 40) + 1
    starts = rng.integers(700, size=40)
    automaton, _ = build_automaton(words, starts, lengths, 3)
    patterns = {
        tuple(words[start:][:length])
        for start, length in zip(starts, lengths, strict=True)
    }
    text = np.concatenate([words, rng.integers(UNKNOWN, 3, 300)])
    assert automaton.length[automaton.scan(text)].tolist() == [
        max(
            (
                len(pattern)
                for pattern in patterns
                if tuple(text[:end][-len(pattern) :]) == pattern
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]


def test_large_benchmark_uses_single_scan_and_matches_brute_force(spark, capsys):
    rng = np.random.default_rng(0)
    fields = [
        [f"w{i}" for i in word_ids]
        for word_ids in (rng.zipf(1.05, (30_000, 42)) % 10**5).tolist()
    ]
    assert sum(len(word) + 1 for field in fields for word in field) > 7 * 10**6
    excerpts = (fields[i * 97][i % 9 :][: 5 + i % 20] for i in range(300))
    texts = [
        [*excerpt, "gap", *fields[i][:10]][: 9 + i]
        for i, excerpt in enumerate(excerpts)
    ]
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(texts):
        for pos in range(len(words) - 9):
            ngram_index[tuple(words[pos : pos + 10])].append((doc_id, pos))
    hits = defaultdict(set)
    matched_items = defaultdict(set)
    for item_id, field in enumerate(fields):
        for start in range(len(field) - 9):
            for doc_id, pos in ngram_index.get(tuple(field[start : start + 10]), ()):
                hits[doc_id].update(range(pos, pos + 10))
                matched_items[doc_id].add(str(item_id))

    items_df = create_local_df(
        spark, enumerate(map(" ".join, fields)), "item_id bigint, text string"
    )
    result_df = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))), Benchmark(items_df)
    )
    result_df.explain()
    assert re.findall("ArrowEval|Exchange|Join", capsys.readouterr().out) == [
        "ArrowEval"
    ]
    assert rows(result_df.drop("spans")) == [
        (doc_id, len(words), len(hits[doc_id]), sorted(matched_items[doc_id]))
        for doc_id, words in enumerate(texts)
    ]


def test_edge_case_documents_and_items(spark):
    tail = " ".join(prose("long", 300_000).split()[-12:])
    items_df = items(
        spark,
        [(1, tail), (1, tail), (2, None), (3, "?!"), (None, prose("repeated", 30))],
    )
    docs_df = documents(spark, edge_case_rows())
    assert rows(find_contamination(docs_df, Benchmark(items_df)).drop("spans")) == [
        (None, 30, 0, []),
        (-7, 30, 30, []),
        (-7, 30, 30, []),
        (-4, 300_000, 12, ["1"]),
        (-3, 0, 0, []),
        (-2, 0, 0, []),
        (-1, 0, 0, []),
    ]
    clean_df = drop_contaminated(docs_df, Benchmark(items_df))
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df.select("doc_id")) == [(None,), (-3,), (-2,), (-1,)]


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some words")])
    items_df = items(spark, [(1, "words")])
    assert rows(find_contamination(docs_df, Benchmark(items_df.limit(0)))) == [
        (1, 2, 0, [], [])
    ]
    assert rows(find_contamination(docs_df.limit(0), Benchmark(items_df))) == []
