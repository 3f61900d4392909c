import math
import re
import zlib
from collections import Counter

import pytest

from modelyard.llm import queries
from modelyard.llm.language import (
    NgramHashing,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from modelyard.session import create_local_df
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_records


def make_labelled_df(spark, pairs):
    return with_clashing_columns(
        create_local_df(spark, pairs, "lang string, text string").coalesce(2)
    )


def ngrams(text):
    normalized = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    ]


def test_language_id_query_is_accurate_on_held_out_documents(spark, sample_dir):
    results_by_id = collect_by_key(queries.language_id(spark, sample_dir), "doc_id")
    docs = read_records(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        id_ for id_, row in results_by_id.items() if row.held_out
    }
    n_correct = sum(
        results_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert len(results_by_id) == len(docs) and n_correct >= 0.97 * len(held_out)


def test_scores_match_naive_bayes_without_hashing(spark):
    train_rows = [
        ("x", "Abra, 1 cadabra!"),
        ("x", "bar"),
        ("y", "ÉCRAN crabe éa"),
        ("z", "дар cab"),
    ]
    counts = {lang: Counter() for lang, _ in train_rows}
    for lang, text in train_rows:
        counts[lang].update(ngrams(text))
    vocabulary = set().union(*counts.values())

    def unnormalized_posterior(lang, text):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        likelihoods = (
            (counts[lang][ngram] + 0.1) / total
            for ngram in ngrams(text)
            if ngram in vocabulary
        )
        return math.prod(likelihoods) * sum(lang == label for label, _ in train_rows)

    texts = ["a", "cra", "ca b", "Éб", "qqq"]
    model = fit_language_model(
        make_labelled_df(spark, train_rows), hashing=NgramHashing(bits=20)
    )
    for doc_id, lang, score, _ in rows(
        identify_language(documents(spark, enumerate(texts)), model)
    ):
        class_scores = {
            label: unnormalized_posterior(label, texts[doc_id]) for label in counts
        }
        assert lang == max(class_scores, key=class_scores.get)
        assert score == pytest.approx(
            class_scores[lang] / sum(class_scores.values()), abs=1e-5
        )


def test_edge_case_rows_and_ties(spark):
    text = prose(1, 200)
    train_rows = [("b", text), ("a", text), (None, "zzz"), ("c", None), ("d", "123")]
    model = fit_language_model(make_labelled_df(spark, train_rows))
    docs_df = documents(spark, [*edge_case_rows(), (1, "12 + 3 = 15")])
    assert model.languages == ["a", "b"]
    assert rows(identify_language(docs_df, model).drop("n_letters")) == [
        *((id_, "a", 0.5) for id_ in (None, -7, -7, -4)),
        *((id_, "und", 0.0) for id_ in (-3, -2, -1, 1)),
    ]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 4
    assert filter_by_language(docs_df, model, ["b"]).isEmpty()
    assert filter_by_language(docs_df, model, min_score=0.6).isEmpty()


def test_filter_drops_unseen_scripts_and_languages_despite_high_posterior(spark):
    # All languages in this test are synthetic.
    cyrillic = ("да", "ро", "жен", "ски")
    latin = ("ak", "ism", "nur", "old", "tri")
    train_rows = [
        *(("ka", prose(seed, 500)) for seed in range(20)),
        ("ka", prose("stray", 3, cyrillic)),
    ]
    model = fit_language_model(make_labelled_df(spark, train_rows))
    valid_texts = [prose("new", 200), "kato", f"{prose('name', 4)} Zürich"]
    docs_df = documents(
        spark,
        enumerate([*valid_texts, prose("stray", 3, cyrillic), prose(1, 60, latin)]),
    )
    assert [row[2] for row in rows(identify_language(docs_df, model))] == [1.0] * 5
    assert rows(filter_by_language(docs_df, model).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_empty_tables(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "?")])
    assert rows(identify_language(docs_df, model)) == [
        (1, "und", 0.0, 4),
        (2, "und", 0.0, 0),
    ]
    assert rows(filter_by_language(docs_df, model).select("doc_id")) == [(1,)]
    assert rows(identify_language(docs_df.limit(0), model)) == []
