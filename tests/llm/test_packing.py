import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from modelyard.llm import cutting_stock, queries
from modelyard.llm.packing import assemble_sequences, pack_documents
from modelyard.llm.tokens import TextEncoder
from tests.llm.support import documents, edge_case_rows, prose
from tests.support.comparison import rows
from tests.support.tables import read_records


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE, 1, word_by_word=True
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_sizes(pieces, capacity):
    """Return token counts per sequence, asserting contiguous sequence IDs and offsets and no overflow."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir, ids_of):
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    expected = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_records(sample_dir, "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        piece_ids = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_ids)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    sizes = sequence_sizes(pieces, 2048)
    assert sum(sizes) > 0.99 * 2048 * len(sizes)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, encoder, ids_of):
    input_rows = [*edge_case_rows(), *((i, prose("tie", 20)) for i in range(40))]
    packed_df = pack_documents(documents(spark, input_rows), encoder, capacity=128)
    pieces = packed_df.collect()
    assert min(sequence_sizes(pieces, 128)[:-1]) >= 0.98 * 128
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, pad_id=7).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4").tolist()
        tokens_by_doc[piece.doc_id] += enumerate(
            sequence[piece.offset :][: piece.length], piece.start
        )
        num_tokens = sum(sequences[piece.sequence_id].lengths)
        assert sequence[num_tokens:] == [7] * (128 - num_tokens)
    for (doc_id, text), count in Counter(input_rows).items():
        assert sorted(tokens_by_doc[doc_id]) == sorted(
            list(enumerate(ids_of(text))) * count
        )


def test_packing_ignores_row_order_and_splitting_can_be_disabled(spark, encoder):
    texts = [(i, prose(i, 5 + i % 17)) for i in range(150)]
    forward, backward = (
        rows(pack_documents(documents(spark, input_rows), encoder, 100, max_padding=1))
        for input_rows in (texts, texts[::-1])
    )
    assert forward == backward and len(forward) == len(texts)


def test_packing_empty_table_returns_no_rows(spark, encoder):
    assert rows(pack_documents(documents(spark, []), encoder)) == []


@pytest.mark.parametrize("formula", ["y = x * x", "y = x^2 ^ z"])
def test_word_by_word_encoding_matches_tokenizer(encoder, ids_of, formula):
    whitespace_text = "a\u00a0b\u2003c\x0bd\x1ce <|endoftext|>x 12.5"
    texts = ["It's  ΟΔΟΣ İ e\u0301 \u0301x", whitespace_text, " ", None, formula]
    full_text_encoder = TextEncoder(
        os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE, 1
    )
    for text_encoder in (encoder, encoder, full_text_encoder):
        ids, offsets = text_encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("modelyard.llm.tokens.MEMO_BYTES", 3_000)
    for text in (prose(i, 60) for i in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


@pytest.mark.parametrize("seed", range(5))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(4, 16), 3, False))
    demand = rng.integers(1, 500, 3)
    patterns = [p for p in product(range(6), repeat=3) if 0 < sizes @ p <= 20]
    bases = np.array(list(combinations(patterns, 3)), float).transpose(0, 2, 1)
    vertices = np.linalg.inv(bases[np.abs(np.linalg.det(bases)) > 0.5]) @ demand
    optimum = vertices[(vertices > -1e-9).all(axis=1)].sum(axis=1).min()
    columns, amounts = cutting_stock.solve_relaxation(sizes, demand, 20)
    assert amounts @ columns == pytest.approx(demand)
    assert amounts.sum() == pytest.approx(optimum, rel=cutting_stock.OPTIMALITY_GAP)


def test_pricing_finds_patterns_missed_by_first_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600
    assert cutting_stock.solve_integer_patterns(histogram) == {
        (51, 26, 23): 600,
        (27, 27, 23, 23): 300,
    }


@pytest.mark.parametrize("seed", range(3))
def test_relaxation_reaches_optimum_with_demand_for_every_length_class(seed):
    sizes = np.arange(1, 257)
    demand = np.bincount(
        np.random.default_rng(seed).lognormal(4.2, 0.9, 200_000).astype(int) % 256
    )
    columns, amounts = cutting_stock.solve_relaxation(sizes, demand, 256)
    assert amounts @ columns == pytest.approx(demand) and (columns @ sizes <= 256).all()
    assert amounts.sum() == pytest.approx(
        sizes @ demand / 256, rel=cutting_stock.OPTIMALITY_GAP
    )


@pytest.mark.parametrize("typical", [15, 60, 120])
def test_patterns_pack_short_pieces_within_padding_bound(typical):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 0.5, 200_000).astype(int)
        + 1
    )
    patterns = cutting_stock.solve_integer_patterns(
        np.bincount(lengths, minlength=2049)
    )
    num_packed = sum(
        len(pattern) * count
        for pattern, count in patterns.items()
        if sum(pattern) >= 0.98 * 2048
    )
    assert num_packed > 0.99 * len(lengths) and max(map(sum, patterns)) <= 2048


@pytest.mark.parametrize("capacity", [1, 301, 2048])
def test_integer_patterns_cover_billions_of_pieces_exactly_once(capacity):
    lengths = np.random.default_rng(0).lognormal(np.log(capacity / 4), 0.9, 200_000)
    histogram = (
        np.bincount(lengths.astype(int) % capacity + 1, minlength=capacity + 1) * 50_001
    )
    patterns = cutting_stock.solve_integer_patterns(histogram)
    packed_counts = np.zeros_like(histogram)
    for pattern, count in patterns.items():
        assert sum(pattern) <= capacity
        np.add.at(packed_counts, list(pattern), count)
    assert (packed_counts == histogram).all()
    assert histogram @ np.arange(capacity + 1) > 0.985 * capacity * patterns.total()


def test_relaxation_logs_round_limit_and_still_meets_demand(monkeypatch, caplog):
    monkeypatch.setattr(cutting_stock, "MAX_PRICING_ROUNDS", 0)
    patterns, amounts = cutting_stock.solve_relaxation(
        np.array([3, 4, 5]), np.array([9.0, 9.0, 9.0]), 11
    )
    assert (
        amounts @ patterns == pytest.approx([9, 9, 9])
        and "ran out of rounds" in caplog.text
    )
