import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from modelyard.session import create_local_df
from modelyard.workspace import materialize
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.comparison import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OTHER_SYLLABLES = ("zyx", "wöp", "qua", "fjo", "bh", "ça")
QUESTION = prose("question", 14)
CLEAN_DOC_IDS = list(range(40))


def corpus():
    """Return 40 clean documents in two synthetic languages, plus rows each filter stage should drop."""
    clean = [(i, prose(i, 20 + 30 * i), "ka") for i in range(30)]
    clean += [
        (i, prose(i, 9 * i, OTHER_SYLLABLES), "zy" if i % 5 else None)
        for i in range(30, 40)
    ]
    no_language = [(100, None, "ka"), (101, "", None), (102, "12 + 30", "zy")]
    low_quality = [
        (i, prose(i, i - 170).replace(" ", "### "), "ka") for i in range(200, 212)
    ]
    duplicates = [(300, *clean[5][1:]), (301, f"{clean[9][1]} kato", "ka"), clean[7]]
    contaminated = [(400, f"{prose(400, 90)} {QUESTION} {prose(401, 90)}", "ka")]
    return [
        (*row, None, None)
        for row in clean + no_language + low_quality + duplicates + contaminated
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*CLEAN_DOC_IDS[::2], *range(200, 208)]
    tables = {
        "documents": create_local_df(spark, corpus(), DOCUMENTS_SCHEMA).toArrow(),
        "labels": pa.table(
            {
                "doc_id": labelled_ids,
                "quality": [int(doc_id < 200) for doc_id in labelled_ids],
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_filter_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs = with_clashing_columns(
        create_local_df(spark, corpus(), DOCUMENTS_SCHEMA).coalesce(2)
    )
    remaining_ids = sorted(row[0] for row in corpus())
    dropped_by_stage = [[100, 101, 102], range(200, 212), [7, 300, 301], [400]]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, docs, data_dir), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs.dtypes
        assert (
            sorted(row.doc_id for row in filtered_df.collect()) == remaining_ids
        ), name
        docs = filtered_df


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    totals = rows(pieces.groupBy("doc_id", "doc_tokens").sum("length"))
    assert [
        doc_id
        for doc_id, doc_tokens, packed_tokens in totals
        if doc_tokens == packed_tokens
    ] == CLEAN_DOC_IDS
    assert (
        len(totals) == len(CLEAN_DOC_IDS)
        and pieces.filter("length(ids) != 4 * length").isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, -7, -7, -4]),
        ("quality_classifier", [None, -7, -7, -4]),
        ("jaccard_join", [None, -7, -4, -3, -2, -1]),
        ("benchmark_decontamination", [None, -7, -7, -4, -3, -2, -1]),
        ("packing", [None, -7, -7, -4, -3, -2, -1]),
    ],
)
def test_stages_handle_unlabelled_edge_case_rows_and_empty_tables(
    spark, data_dir, name, ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = create_local_df(
        spark, [(*row, None, None, None) for row in edge_case_rows()], DOCUMENTS_SCHEMA
    )
    docs = with_clashing_columns(edge_case_df.coalesce(2))
    result = stage(spark, docs, data_dir)
    first_rows = result.filter("start = 0") if name == "packing" else result
    assert [row[0] for row in rows(first_rows.select("doc_id"))] == ids
    empty_result = stage(spark, docs.limit(0), data_dir)
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()


def readme_example(keyword):
    readme = (
        Path(corpus_pipeline.__file__)
        .with_name("README.md")
        .read_text(encoding="utf-8")
    )
    (example,) = (
        code for code in re.findall(r"(?s)```python(.*?)```", readme) if keyword in code
    )
    return example


def test_readme_example_collapses_repeats_and_mixes_by_weight(spark, out_dir):
    tags = [["web"], ["web", "maths"], ["code"], ["code", "maths"]]
    input_rows = [(i, prose(i, 9) + " again" * 30, tags[i % 4]) for i in range(20)]
    docs = create_local_df(
        spark, input_rows, "doc_id bigint, text string, tags array<string>"
    )
    exec(readme_example("mix_sources"), {"docs": docs, "mix_dir": out_dir})
    texts = [row.text for row in spark.read.parquet(out_dir).collect()]
    assert sum(len(text.split()) for text in texts) == 200 and not any(
        "again again" in text for text in texts
    )


def test_readme_example_writes_sequences_that_decode_to_clean_text(spark, out_dir):
    example = readme_example("pack_documents")
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    text = "Kept,  with its\nwhite space."
    docs = documents(spark, [(1, text), (2, text.upper()), (3, "It is forty-two.")])
    benchmark_df = create_local_df(
        spark,
        [(1, QUESTION, "forty two")],
        "item_id int, question string, answer string",
    )
    exec(
        example,
        {
            "docs": docs,
            "quiz": benchmark_df,
            "tokenizer_dir": tokenizer_dir,
            "sequences_dir": out_dir,
        },
    )
    (sequence,) = spark.read.parquet(out_dir).collect()
    *ids, eos_id = np.frombuffer(sequence.ids, "<u4")[: sum(sequence.lengths)].tolist()
    assert (
        Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").decode(ids),
        eos_id,
    ) == (text, 50256)
