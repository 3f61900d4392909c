import random
import re

import pytest
from pyspark.sql.functions import lit

from modelyard.llm import licenses, queries
from modelyard.llm.license_templates import NOTICES
from modelyard.session import create_local_df
from tests.llm.support import documents, prose
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_records

TEMPLATES_SCHEMA = "license string, text string"


def trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def test_identifies_each_standard_notice_at_every_offset(spark):
    cases = [(name, text, offset) for name, text in NOTICES for offset in range(4)]
    texts = [
        f"{prose(i, offset)}\n{text} {prose(-i, i % 5)}"
        for i, (_, text, offset) in enumerate(cases)
    ]
    notices_df = licenses.find_notices(
        documents(spark, enumerate(texts)), licenses.standard_templates(spark)
    )
    assert rows(notices_df) == [
        (i, name, 1.0, offset, offset + len(re.findall(r"[^\W_]+", text)))
        for i, (name, text, offset) in enumerate(cases)
    ]


def test_edited_notice_detection_matches_brute_force_containment(spark):
    rng = random.Random(1)
    templates = {f"made-up-{size}": prose(size, size) for size in (12, 40, 150)}
    texts = []
    for doc_id in range(300):
        words = rng.choice(list(templates.values())).split()
        for _ in range(rng.randint(0, len(words) // 7)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        texts.append(f"{'lead ' * (doc_id % 7)}{' '.join(words).upper()} tail")
    expected = {
        (doc_id, name): containment
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
        if (
            containment := len(trigrams(text) & trigrams(template))
            / len(trigrams(template))
        )
        >= 0.8
    }
    templates_df = create_local_df(spark, templates.items(), TEMPLATES_SCHEMA)
    actual = collect_by_key(
        licenses.find_notices(documents(spark, enumerate(texts)), templates_df),
        "doc_id",
        "license",
    )
    assert 100 < len(expected) < 290
    assert {key: row.containment for key, row in actual.items()} == pytest.approx(
        expected
    )


def test_finds_notices_with_long_insertions_without_merging_adjacent_matches(spark):
    # The inserted text is synthetic.
    words = next(
        text for _, text in NOTICES if text.startswith("Permission is hereby")
    ).split()

    def with_insertion(insertion):
        return " ".join([*words[:14], insertion, *words[14:]])

    texts = [
        with_insertion(prose(0, 10)),
        f"{prose(1, 50)} {with_insertion(prose(1, 40))}",
        f"{with_insertion(prose(2, 10))} {with_insertion('')} {with_insertion(prose(2, 10))}",
        with_insertion(f"{prose(3, 9)} free of charge {prose(3, 9)}"),
        "GNU General Public License, version 2 GNU Lesser General Public License, version 3",
    ]
    notices_df = licenses.find_notices(
        documents(spark, enumerate(texts)), licenses.standard_templates(spark)
    )
    assert rows(notices_df) == [
        (0, "MIT", 25 / 27, 0, 39),
        (1, "MIT", 25 / 27, 50, 119),
        (2, "MIT", 25 / 27, 0, 39),
        (2, "MIT", 25 / 27, 68, 107),
        (2, "MIT", 1.0, 39, 68),
        (3, "MIT", 25 / 27, 0, 50),
        (4, "GPL-2.0", 1.0, 0, 6),
        (4, "LGPL-3.0", 1.0, 6, 13),
    ]


def test_scan_handles_edge_case_rows(spark):
    mit = "Released under the MIT License."
    edge_cases = [
        (1, None),
        (2, ""),
        (3, f"{prose(3, 60_000)} {mit} All rights reserved. {mit}"),
        (4, mit),
        (4, mit),
        (5, "All rights were reserved under the license."),
        (None, "all RIGHTS\nreserved"),
    ]
    assert rows(
        licenses.scan_licenses(
            documents(spark, edge_cases), licenses.standard_templates(spark)
        )
    ) == [
        (None, ["LicenseRef-All-Rights-Reserved"], 1, 1.0),
        (1, [], 0, 0.0),
        (2, [], 0, 0.0),
        (3, ["LicenseRef-All-Rights-Reserved", "MIT"], 3, 1.0),
        (4, ["MIT"], 1, 1.0),
        (4, ["MIT"], 1, 1.0),
        (5, [], 0, 0.0),
    ]


def test_scan_counts_eight_thousand_notices_in_one_document(spark):
    lines = ["Released under the MIT License.", "All rights reserved."]
    text = "\n".join(f"{prose(i, 3)} {lines[i % 2]}" for i in range(8_000))
    result = licenses.scan_licenses(
        documents(spark, [(1, text)]), licenses.standard_templates(spark)
    )
    assert rows(result) == [(1, ["LicenseRef-All-Rights-Reserved", "MIT"], 8_000, 1.0)]


def test_scan_handles_invalid_or_tied_templates_and_empty_tables(spark):
    text = "free for all uses"
    template_rows = [
        ("b", text),
        ("a", text),
        ("a", text),
        (None, text),
        ("c", None),
        ("d", "all uses"),
    ]
    docs = documents(spark, [(1, text)])
    templates_df = create_local_df(spark, template_rows, TEMPLATES_SCHEMA)
    assert rows(licenses.scan_licenses(docs, templates_df)) == [(1, ["a"], 1, 1.0)]
    assert rows(licenses.scan_licenses(docs, templates_df.limit(0))) == [
        (1, [], 0, 0.0)
    ]
    assert rows(licenses.scan_licenses(docs.limit(0), templates_df)) == []


@pytest.mark.parametrize(
    ("similarity", "band_rows"), [(1 / 6, 1), (0.5, 1), (2 / 3, 2)]
)
def test_band_count_is_minimal_for_target_recall(spark, similarity, band_rows):
    bands_col = licenses.min_bands_for_recall(lit(similarity), lit(band_rows), 0.9999)
    bands = spark.range(1).select(bands_col).first()[0]
    miss_prob = 1 - similarity**band_rows
    assert miss_prob**bands <= 1e-4 < miss_prob ** (bands - 1)


def test_query_finds_sample_notices_without_python_udfs(spark, tiny_dir, capsys):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    result = queries.license_scan(spark, tiny_dir)
    assert dict(result.select("doc_id", "licenses").collect()) == {
        doc["doc_id"]: ",".join(
            name for name, phrase in license_phrases.items() if phrase in doc["text"]
        )
        for doc in read_records(tiny_dir, "documents")
    }
    result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
