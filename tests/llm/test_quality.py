import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import queries
from modelyard.llm.quality import (
    document_statistics,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from modelyard.llm.text_statistics import STATISTICS, text_statistics
from modelyard.session import create_local_df
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_records


def labels(spark, pairs):
    return with_clashing_columns(
        create_local_df(spark, pairs, "doc_id bigint, quality int")
    )


def test_query_has_high_recall_per_class_on_held_out_labels(spark, sample_dir):
    rows_by_id = collect_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    assert len(rows_by_id) == len(read_records(sample_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        label
        for label in read_records(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            rows_by_id[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_text_statistics_match_worked_example():
    row = text_statistics(pa.array(["x", "Go go go go 42!\n#tag", None]))[1]
    counts = np.sin(row[2:]) ** 2 * ([120] * 6 + [22] * 5)
    assert np.expm1(row[:2]) == pytest.approx([6, 2.5])
    assert dict(zip(STATISTICS[2:], counts.round(9), strict=True)) == {
        "capitals": 1,
        "digits": 2,
        "punctuation": 0,
        "exclamations": 1,
        "symbols": 1,
        "line_breaks": 1,
        "short_words": 5,
        "long_words": 0,
        "commonest_word": 3,
        "repeated_words": 3,
        "repeated_phrases": 1,
    }


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(3)
    num_features = len(STATISTICS)
    y = (np.arange(300) % 3 > 0).astype(int)
    x = (
        5
        + rng.normal(size=(300, num_features)) * (1 - 0.3 * y[:, None])
        + 0.2 * y[:, None]
    )
    statistics = create_local_df(
        spark, enumerate(x.tolist()), "doc_id bigint, statistics array<double>"
    )
    model = fit_quality_model(
        statistics, labels(spark, enumerate(y.tolist())), 0.3, 0.1
    )

    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    joint = []
    for label, prior in enumerate([1 / 3, 2 / 3]):
        blended_cov = (
            0.7 * class_covs[label] + 0.3 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.9 * blended_cov + np.diag(0.1 * x.var(axis=0) + 1e-4)
        deviations = x - x[y == label].mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        joint.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [score for _, score in rows(score_quality(statistics, model))]
    assert scores == pytest.approx(joint[1] / sum(joint), abs=1e-8)


def test_handles_edge_case_rows_and_invalid_labels(spark):
    # The low-quality texts are deliberately corrupted.
    texts = [
        (i, prose(i, 20 + i * 9).replace(" ", " " if i % 2 else "$$ "))
        for i in range(60)
    ]
    label_rows = [(i, i % 2) for i in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, texts + edge_case_rows())
    statistics = document_statistics(docs)
    model = fit_quality_model(statistics, labels(spark, label_rows))
    scores = rows(score_quality(statistics, model))
    assert model.good_share == 0.5 and len(scores) == 67
    assert [round(score) for _, score in scores[7:]] == [i % 2 for i in range(60)]
    assert scores[0][1] > 0.9 and scores[1] == scores[2] and 0 <= scores[3][1] <= 1
    assert scores[4:7] == [(-3, 0.0), (-2, 0.0), (-1, 0.0)]
    filtered_df = filter_by_quality(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id, score in scores if score >= 0.3
    ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], 0.5)]
)
def test_handles_missing_and_tied_classes(spark, marks, score):
    statistics = document_statistics(documents(spark, [(1, "same"), (2, "same")]))
    model = fit_quality_model(statistics, labels(spark, marks))
    assert [row[1] for row in rows(score_quality(statistics, model))] == pytest.approx(
        [score] * 2
    )


def test_scoring_empty_table_returns_no_rows(spark):
    statistics = document_statistics(documents(spark, []))
    assert (
        rows(
            score_quality(statistics, fit_quality_model(statistics, labels(spark, [])))
        )
        == []
    )


def test_fit_and_filter_plans_each_have_one_python_udf_evaluation(
    spark, monkeypatch, capsys
):
    docs = documents(spark, [(1, "word")])
    statistics = document_statistics(docs)
    monkeypatch.setattr(type(docs), "collect", lambda df: df.explain() or [])
    model = fit_quality_model(statistics, labels(spark, [(1, 1)]))
    filter_by_quality(docs, model, 0.3).explain()
    assert (
        re.findall(r"\w*Arrow\w*", capsys.readouterr().out) == ["ArrowEvalPython"] * 2
    )
