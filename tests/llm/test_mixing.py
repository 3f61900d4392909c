import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, islice, product

import pytest

from modelyard.functions.draws import uniform
from modelyard.llm import mixing, queries, queries_sql
from modelyard.llm.mixing import Mixture, mix_sources, materialize_mixture
from modelyard.llm.word_flow import (
    STEPS_PER_PASS,
    allocate_capped_budget,
    solve_word_allocation,
)
from modelyard.session import create_local_df
from tests.llm.support import edge_case_rows, prose, with_clashing_columns
from tests.support.comparison import assert_matches_sql, rows


def corpus(spark, input_rows, source_type="string"):
    df = create_local_df(
        spark, input_rows, f"doc_id bigint, text string, source {source_type}"
    )
    return with_clashing_columns(df.coalesce(3))


def sampled_by_source(mix_rows):
    word_counts = Counter()
    for row in mix_rows:
        assert sum(share.taken for share in row.shares) == row.taken <= 3 * row.size
        word_counts.update({share.source: share.taken for share in row.shares})
    return word_counts


def test_query_meets_each_source_word_target(spark, sample_dir):
    result = queries.source_mixture(spark, sample_dir)
    assert_matches_sql(result.drop("taken"), queries_sql.SOURCE_TARGETS_SQL, sample_dir)
    word_counts = Counter()
    partial_doc_counts = Counter()
    for row in result.collect():
        word_counts[row.source, row.target] += row.taken
        partial_doc_counts[row.source] += bool(row.taken % row.size)
        assert (
            abs(row.taken / row.size - row.target / row.source_size) < 1
            and row.taken <= 3 * row.size
        )
    assert all(abs(count - target) <= 0.5 for (_, target), count in word_counts.items())
    assert max(partial_doc_counts.values()) == 1


def test_capped_budget_redistributes_excess_iteratively():
    assert allocate_capped_budget([5, 2, 1, 0], [10, 55, 900, 900], 100) == [
        10,
        55,
        35,
        0,
    ]
    assert allocate_capped_budget([1, 2], [90, 90], 100) == [
        Fraction(100, 3),
        Fraction(200, 3),
    ]
    assert allocate_capped_budget([1, 2], [0, 9], 100) == [0, 9]


def test_word_allocation_is_min_cost_max_flow():
    def objective(flows, sizes):
        totals = [sum(flow.values()) for flow in flows]
        words = (
            (word, size)
            for count, size in zip(totals, sizes, strict=True)
            for word in range(count)
        )
        return -sum(totals), sum(
            (-(word + 1) * STEPS_PER_PASS // size) ** 2 for word, size in words
        )

    def is_feasible(flows, sizes, quotas):
        within_caps = all(
            sum(flow.values()) <= 2 * size
            for flow, size in zip(flows, sizes, strict=True)
        )
        return within_caps and all(
            sum(flow.get(i, 0) for flow in flows) <= quota
            for i, quota in enumerate(quotas)
        )

    rng = random.Random(0)
    for _ in range(60):
        patterns = rng.sample([(0,), (1,), (2,), (0, 1), (1, 2), (0, 2)], 3)
        sizes, quotas = rng.choices(range(4), k=3), rng.choices(range(5), k=3)
        candidates = [
            [
                dict(zip(pattern, counts, strict=True))
                for counts in product(*(range(quotas[i] + 1) for i in pattern))
            ]
            for pattern in patterns
        ]
        optimum = min(
            objective(flows, sizes)
            for flows in product(*candidates)
            if is_feasible(flows, sizes, quotas)
        )
        actual = solve_word_allocation(patterns, sizes, quotas, 2)
        assert (
            is_feasible(actual, sizes, quotas) and objective(actual, sizes) == optimum
        )


def test_allocates_shared_words_to_source_without_alternatives():
    actual = solve_word_allocation(
        [(0, 1), (1, 2), (0,)], [160, 160, 160], [160, 160, 160], 3
    )
    assert actual == [{0: 0, 1: 160}, {1: 0, 2: 160}, {0: 160}]


def test_overlapping_sources_meet_targets_regardless_of_row_order_and_bucket_size(
    spark, monkeypatch
):
    patterns = [
        ["web"],
        ["web", "code", "web"],
        ["maths", "code"],
        ["code", "web"],
        [],
        None,
    ]
    input_rows = [(i, prose(i, 1 + i % 17), patterns[i % 6]) for i in range(600)]
    mixture = Mixture({"web": 2, "code": 1, "maths": 1})
    total = sum(1 + i % 17 for i in range(600))
    mix_rows = mix_sources(
        corpus(spark, input_rows, "array<string>"), mixture
    ).collect()
    targets = {"web": total / 2, "code": total / 4, "maths": total / 4}
    assert sampled_by_source(mix_rows) == pytest.approx(targets, abs=0.5)
    assert max(row.taken / row.size for row in mix_rows) == 2

    monkeypatch.setattr(mixing, "DOCUMENTS_PER_BUCKET", 7)
    reversed_docs = corpus(spark, input_rows[::-1], "array<string>")
    assert rows(mix_sources(reversed_docs, mixture)) == sorted(mix_rows)
    assert rows(mix_sources(reversed_docs, Mixture(mixture.weights, seed=1))) != sorted(
        mix_rows
    )


def test_sources_get_consecutive_word_ranges_per_pattern_with_small_shuffle(
    spark, capsys
):
    patterns = [["a"], ["a", "b", "c"], ["a", "b", "c"]]
    input_rows = [
        (i, "word " * (i % 5), patterns[i % 3]) for i in [*range(6_000), *range(300)]
    ]
    docs = corpus(spark, input_rows, "array<string>")
    mixture = Mixture({"a": 7, "b": 4, "c": 2}, share=1.7)
    mix_df = mix_sources(docs, mixture, carry=["text"])
    actual, word_counts = Counter(), Counter()
    for row in mix_df.collect():
        actual.update({(row.doc_id, share.source): share.taken for share in row.shares})
        word_counts.update(
            {(len(row.shares), share.source): share.taken for share in row.shares}
        )

    sort_key = uniform(0, 1, mixture.seed, "doc_id", "text")
    expected = Counter()
    sorted_rows = docs.orderBy(sort_key).select("doc_id", "source").collect()
    for pattern in patterns[:2]:
        word_doc_ids = cycle(
            [
                i
                for i, sources in sorted_rows
                if sources == pattern
                for _ in range(i % 5)
            ]
        )
        for source in pattern:
            expected.update(
                (i, source)
                for i in islice(word_doc_ids, word_counts[len(pattern), source])
            )
    assert actual == expected and actual.total() == pytest.approx(
        1.7 * 2 * len(input_rows), abs=1.5
    )

    mix_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < len(input_rows) / 10


def test_materialized_mixture_contains_exactly_the_sampled_words(spark):
    input_rows = [
        (i, "\n" + prose(i, 9).replace(" ", " \t"), "ab"[i > 3]) for i in range(20)
    ]
    mix_df = mix_sources(
        corpus(spark, input_rows),
        Mixture({"a": 7, "b": 3}, share=0.75),
        carry=["text", "source"],
    )
    word_counts = Counter()
    for row in materialize_mixture(mix_df).collect():
        assert input_rows[row.doc_id][1].startswith(row.text) and row.repeat < 3
        assert len(row.text.split()) == row.size
        word_counts[row.source] += row.size
    assert word_counts == pytest.approx({"a": 94.5, "b": 40.5}, abs=0.5)


def test_handles_edge_case_rows_and_empty_tables_and_rejects_too_many_patterns(
    spark, monkeypatch
):
    sources = ["blank", "blank", None, "long", None, None, "unlisted"]
    docs = corpus(
        spark,
        [(*row, source) for row, source in zip(edge_case_rows(), sources, strict=True)],
    )
    mixture = Mixture({"blank": 1, "long": 1, None: 1, "absent": 9})
    mix_rows = mix_sources(docs, mixture).collect()
    assert Counter(row[:2] for row in mix_rows) == Counter(
        (i, len((text or "").split())) for i, text in edge_case_rows()
    )
    assert sampled_by_source(mix_rows) == Counter({None: 180, "long": 300_090 - 180})
    assert rows(mix_sources(docs.limit(0), mixture)) == []
    monkeypatch.setattr(mixing, "MAX_ROUTE_BYTES", 100)
    with pytest.raises(ValueError, match="too many ways"):
        mix_sources(docs, mixture)
