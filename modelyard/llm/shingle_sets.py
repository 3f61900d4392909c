"""Build each text's set of word shingles, ordered by corpus-wide shingle frequency.

Texts are read once, in blocks. Each block sends its distinct shingles to the counter task that owns
their hash range, so even a shingle that occurs in a third of all texts is sent only once per block.
Counters return counts only for shingles that occur in more than one set. The rest, the vast majority,
cannot be in any intersection, so only their number per set is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from xxhash import xxh3_128_digest

from modelyard.llm.batches import run_offsets, segment_sums, chunk_text_batches
from modelyard.llm.byte_planes import pack, unpack
from modelyard.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRouter,
    extract_metadata,
    choose_num_receivers,
    decode_records,
)
from modelyard.llm.words import hash_rows, hash_windows, split_words
from modelyard.tasks import Batches, map_batches

BLOCK_SHINGLES = 2**20
TEXT_BYTES_PER_COUNTER = 8 * 2**20

_SETS_SCHEMA = "id bigint, digest binary, size bigint, shared struct<tokens: array<bigint>, widths: binary>"
_SHARED_ARROW_TYPE = pa.struct({"tokens": pa.list_(pa.int64()), "widths": pa.binary()})
# Sets are numbered from 1 within their block, which leaves 0 free as a sentinel.
_MULTIPLE_OWNERS = 0


class _BlockManifest(NamedTuple):
    """Block metadata, sent to the task that will receive the block's count responses.

    Per row: the id and set index. Per set: the two halves of its digest, and its size. Per shingle
    that occurs in several of the block's sets: its hash, the number of those sets, and their ids.
    """

    block: np.ndarray
    ids: np.ndarray
    lacks_id: np.ndarray
    set_of_row: np.ndarray
    digests: np.ndarray
    sizes: np.ndarray
    local_tokens: np.ndarray
    local_counts: np.ndarray
    local_owners: np.ndarray


def build_ordered_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    class_bounds: Sequence[int],
) -> DataFrame:
    """Return the id, set ``digest``, set ``size`` and ``shared`` shingles for each ``(id, text)`` row.

    ``shared.tokens`` holds the 64-bit hashes of the shingles that also occur in other sets, rarest
    first. ``shared.widths`` holds their frequency classes: 1 plus the number of ``class_bounds`` less
    than or equal to the frequency. ``shared`` is null if there are too few such shingles to reach
    ``threshold``, and for duplicates of an earlier set in the same block.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    router = ShuffleRouter.to(
        choose_num_receivers(texts.sparkSession, text_bytes, TEXT_BYTES_PER_COUNTER)
    )
    # Sort so that a retried task produces the same blocks regardless of input row order.
    sorted_texts = texts.sortWithinPartitions(xxhash64("text"), "id")
    requests = map_batches(
        sorted_texts,
        partial(_emit_count_requests, shingle_words, router),
        MESSAGE_SCHEMA,
    )
    responses = router.deliver(
        requests, partial(_answer_count_requests, router), MESSAGE_SCHEMA
    )
    return router.deliver(
        responses, partial(_order_blocks, threshold, class_bounds), _SETS_SCHEMA
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than ``shingle_words`` words forms a single shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    window_hashes = hash_windows(hashes, shingle_words)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            shingles = np.sort(window_hashes[start : end - shingle_words + 1])
            yield shingles[run_offsets(shingles)[:-1]]
        else:
            yield hash_rows(hashes[start:end]) if end > start else hashes[:0]


def _emit_count_requests(
    shingle_words: int, post: ShuffleRouter, batches: Batches
) -> Batches:
    block_id = TaskContext.get().partitionId() << 32
    ids, digests, sets, block_size = [], [], {}, 0
    for chunk in chunk_text_batches(batches):
        ids += chunk["id"].to_pylist()
        block_size += len(chunk)
        for tokens in shingle_hashes(chunk["text"], shingle_words):
            digests.append(xxh3_128_digest(tokens))
            if sets.setdefault(digests[-1], tokens) is tokens:
                block_size += len(tokens)
        if block_size >= BLOCK_SHINGLES:
            yield from _build_count_requests(
                block_id, post, ids, digests, sets
            ).to_batches()
            block_id = block_id + 1
            ids = []
            digests = []
            sets = {}
            block_size = 0
    if ids:
        yield from _build_count_requests(
            block_id, post, ids, digests, sets
        ).to_batches()


def _build_count_requests(
    block_id: int,
    post: ShuffleRouter,
    ids: list,
    digests: list[bytes],
    sets: dict[bytes, np.ndarray],
) -> pa.Table:
    """Build a ``(token, count, sole owner, block)`` record per distinct shingle, plus the block manifest."""
    sizes = [len(tokens) for tokens in sets.values()]
    tokens = np.concatenate(list(sets.values()))
    order = np.argsort(tokens)
    tokens, owners = tokens[order], np.repeat(np.arange(1, len(sets) + 1), sizes)[order]
    runs = run_offsets(tokens)
    counts = np.diff(runs)
    distinct_tokens = tokens[runs[:-1]]
    sole_owners = np.where(counts == 1, owners[runs[:-1]], _MULTIPLE_OWNERS)

    index_by_digest = {digest: i for i, digest in enumerate(sets)}
    manifest = _BlockManifest(
        block=np.array([block_id], np.uint64),
        ids=np.array([id_ or 0 for id_ in ids], np.int64),
        lacks_id=np.array([id_ is None for id_ in ids]),
        set_of_row=np.array([index_by_digest[digest] for digest in digests]),
        digests=np.frombuffer(b"".join(sets), "<u8"),
        sizes=np.array(sizes),
        local_tokens=distinct_tokens[counts > 1],
        local_counts=counts[counts > 1],
        local_owners=owners[np.repeat(counts > 1, counts)],
    )
    receivers = (distinct_tokens >> np.uint64(32)) * np.uint64(
        post.receivers
    ) >> np.uint64(32)
    records = [
        distinct_tokens,
        counts,
        sole_owners,
        np.broadcast_to(manifest.block, len(distinct_tokens)),
    ]
    return post.address(
        receivers,
        records,
        [(_block_receivers(manifest.block, post).item(), pack(manifest))],
    )


def _block_receivers(block_ids: np.ndarray, post: ShuffleRouter) -> np.ndarray:
    return hash_rows([block_ids]) % post.receivers


def _answer_count_requests(post: ShuffleRouter, mail: pa.Table) -> pa.Table:
    """Return the records of shared shingles, with per-block counts replaced by corpus-wide counts."""
    records = decode_records(mail, 4)
    tokens, counts, _, block_ids = records
    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    counts[order] = np.repeat(
        segment_sums(counts[order], runs, np.uint64), np.diff(runs)
    )
    shared_idx = np.flatnonzero(counts > 1)
    receivers = _block_receivers(block_ids[shared_idx], post)
    receiver_order = np.argsort(receivers, kind="stable")
    manifests = [
        (mail["receiver"][0].as_py(), payload) for payload in extract_metadata(mail)
    ]
    return post.address(
        receivers[receiver_order],
        records.take(shared_idx[receiver_order], axis=1),
        manifests,
    )


def _order_blocks(
    threshold: Fraction, class_bounds: Sequence[int], mail: pa.Table
) -> pa.Table:
    responses, block_ids = np.split(decode_records(mail, 4), [3])
    tables = []
    for manifest in (
        _BlockManifest(*unpack(payload)) for payload in extract_metadata(mail)
    ):
        block_responses = responses.compress(block_ids[0] == manifest.block, axis=1)
        tables.append(
            _order_block(
                manifest,
                block_responses[:, np.argsort(block_responses[0])],
                threshold,
                class_bounds,
            )
        )
    return pa.concat_tables(tables)


def _order_block(
    manifest: _BlockManifest,
    responses: np.ndarray,
    threshold: Fraction,
    class_bounds: Sequence[int],
) -> pa.Table:
    (
        _,
        ids,
        id_is_null,
        set_of_row,
        digests,
        sizes,
        local_tokens,
        local_counts,
        local_owners,
    ) = manifest
    tokens, counts, owners = responses
    sole_owner_idx = np.flatnonzero(owners != _MULTIPLE_OWNERS)
    multi_owner_idx = np.repeat(
        np.searchsorted(tokens, local_tokens), local_counts.astype(np.intp)
    )
    frequency_order = np.argsort(counts, kind="stable")
    ranks = np.argsort(frequency_order)[
        np.concatenate([sole_owner_idx, multi_owner_idx])
    ]
    postings = np.sort(
        np.concatenate([owners[sole_owner_idx], local_owners]).astype(np.int64) << 32
        | ranks
    )
    token_idx = frequency_order[postings & 0xFFFFFFFF]
    set_offsets = np.searchsorted(postings >> 32, np.arange(1, len(sizes) + 2))
    widths = (1 + np.searchsorted(class_bounds, counts, side="right")).astype(np.uint8)

    shared = [None] * len(ids)
    for set_idx, row in enumerate(np.unique(set_of_row, return_index=True)[1]):
        shared_idx = token_idx[set_offsets[set_idx] : set_offsets[set_idx + 1]]
        if len(shared_idx) >= max(1, math.ceil(threshold * int(sizes[set_idx]))):
            shared[row] = (
                tokens[shared_idx].view(np.int64),
                widths[shared_idx].tobytes(),
            )
    return pa.table(
        {
            "id": pa.array(ids.view(np.int64), mask=id_is_null.astype(bool)),
            "digest": [
                digest.tobytes() for digest in digests.reshape(-1, 2)[set_of_row]
            ],
            "size": sizes[set_of_row].view(np.int64),
            "shared": pa.array(shared, _SHARED_ARROW_TYPE),
        }
    )
