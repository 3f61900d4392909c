"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

Identical sets are deduplicated first. The rest are joined on the signatures from ``prefixes``, and
every edge is verified on the full sets. To avoid quadratic cost on large near-duplicate clusters,
candidates are checked in two passes: first each set against the best candidate in the posting list
of each of its signatures, then only the remaining pairs that would merge two different components.
Most of these share only a passage, and ``bitmaps`` prunes them before any tokens are joined.
A skipped pair is therefore either not similar or already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from modelyard.llm.bitmaps import passes_bitmap_filter, build_set_bitmaps
from modelyard.llm.components import connected_components
from modelyard.llm.parcels import freeing_shuffles
from modelyard.llm.prefixes import prefix_signatures
from modelyard.llm.shingle_sets import build_ordered_shingle_sets
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize, release

# Long posting lists are self-joined in blocks of about this many postings per side.
POSTINGS_PER_BLOCK = 1_024

_ENTRY_COLUMNS = ("signature", "node", "size", "limit")
_SETS_PER_BATCH = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and indexing settings for near-duplicate detection.

    Shingles whose set frequency reaches the first of the ascending ``class_bounds`` are indexed in
    pairs, those that reach the second in triples, and so on. The bounds affect only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    class_bounds: tuple[int, ...] = (32, 4096)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash.
    Documents share an edge if their similarity is at or above the threshold, and ``component_id``
    is the smallest id in the connected component. A text shorter than one shingle counts as one.
    A text that is null or has no words has no shingles and no edges. A row with a null id has no
    edges and a null component. Rows with the same id share their edges. Long texts are not
    truncated. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        col(text_col).cast("string").alias("text"),
    )
    with freeing_shuffles(docs.sparkSession):
        doc_sets = build_ordered_shingle_sets(
            texts, settings.shingle_words, settings.ratio, settings.class_bounds
        )
        doc_sets = materialize(doc_sets, "shingle-sets")
        sets = materialize(_distinct_sets(doc_sets), "distinct-sets")
        similarity_edges = _find_similarity_edges(sets, settings)
        # Treat exact duplicates as ordinary edges, since one id may have several texts.
        id_to_node = doc_sets.select("digest", "id").join(
            sets.select("digest", "node"), "digest"
        )
        edges = (
            id_to_node.filter(col("id") != col("node"))
            .select("id", "node")
            .union(similarity_edges)
        )
        components = connected_components(edges).withColumnRenamed("node", "id")
        release(sets, similarity_edges)
    return doc_sets.join(components, "id", "left").select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Ties on id are broken by text, then by the remaining columns serialized as JSON, both in
    ascending order. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, settings, id_col, text_col).toDF(
        "id", "size", "component"
    )
    canonical_ids = groups.filter(col("id") == col("component")).select("id")
    packed = docs.select(
        col(id_col).cast("bigint").alias("id"), struct("*").alias("row")
    )
    packed = packed.withColumn("rest", col("row").dropFields(text_col))
    row_num = row_number().over(
        Window.partitionBy("id").orderBy(col("row")[text_col], to_json("rest"))
    )
    deduplicated = (
        packed.join(canonical_ids, "id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(col(id_col).isNull()))


def _distinct_sets(doc_sets: DataFrame) -> DataFrame:
    """Return the distinct sets with exact duplicates or possible matches, keyed by their smallest id."""
    sets = doc_sets.filter(col("size") > 0).groupBy("digest", "size")
    sets = sets.agg(
        F.min("id").alias("node"),
        count("id").alias("copies"),
        any_value("shared", True).alias("shared"),
    )
    is_candidate = (col("copies") > 1) | col("shared").isNotNull()
    return sets.filter(is_candidate & col("node").isNotNull())


def _find_similarity_edges(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return edges that yield the same connected components as the full similarity graph."""
    sets = sets.filter(col("shared").isNotNull()).select("node", "size", "shared.*")
    schema = ", ".join(f"`{name}` bigint" for name in _ENTRY_COLUMNS)
    entries = materialize(
        map_batches(sets, partial(_build_index_entries, settings), schema), "signatures"
    )
    signature_stats = materialize(_find_shared_signatures(entries), "holders")
    size_filter = (col("limit") >= col("least_size")) & (
        col("size") <= col("most_limit")
    )
    candidates = (
        entries.join(signature_stats, "signature")
        .filter(size_filter)
        .select(*_ENTRY_COLUMNS, "leader")
    )
    candidates = materialize(candidates, "shared-signatures")
    release(entries, signature_stats)

    leader_pairs = _size_filtered_pairs(candidates.withColumnRenamed("leader", "other"))
    components = connected_components(_verify_pairs(leader_pairs, sets, settings.ratio))
    cross_postings = _cross_component_postings(
        candidates.select(*_ENTRY_COLUMNS), components
    )
    release(candidates)
    edges = components
    if not cross_postings.isEmpty():
        cross_pairs = _cross_component_pairs(cross_postings, sets, settings.ratio)
        if not cross_pairs.isEmpty():
            edges = materialize(
                components.union(_verify_pairs(cross_pairs, sets, settings.ratio)),
                "links",
            )
        release(cross_pairs)
    release(cross_postings)
    return edges


def _build_index_entries(settings: JaccardSettings, batches: Batches) -> Batches:
    ratio = settings.ratio
    n_classes = len(settings.class_bounds) + 1
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            sets = batch.slice(start, _SETS_PER_BATCH)
            results = []
            for size, tokens, widths in zip(
                sets["size"], sets["tokens"], sets["widths"], strict=True
            ):
                shared = tokens.values.to_numpy(), np.frombuffer(
                    widths.as_py(), np.uint8
                )
                results.append(
                    prefix_signatures(size.as_py(), *shared, ratio, n_classes)
                )
            signatures, limits = map(np.concatenate, zip(*results, strict=True))
            set_indices = np.repeat(
                np.arange(len(sets)),
                [len(set_signatures) for set_signatures, _ in results],
            )
            columns = [
                signatures,
                sets["node"].take(set_indices),
                sets["size"].take(set_indices),
                limits,
            ]
            yield pa.record_batch(columns, list(_ENTRY_COLUMNS))


def _find_shared_signatures(entries: DataFrame) -> DataFrame:
    """Return signatures that may match two sets. ``leader`` is the posting with the largest ``limit - size``."""
    posting = struct(
        (col("size") - col("limit")).alias("rank"), "node", "size", "limit"
    )
    signature_stats = entries.groupBy("signature").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max("limit").alias("most_limit"),
        F.min(posting).alias("leader"),
    )
    return signature_stats.filter(
        (col("holders") > 1) & (col("least_size") <= col("most_limit"))
    )


def _size_filtered_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct pairs of an entry and its ``other`` whose sizes are within each other's limit."""
    node, other = col("node"), col("other")
    is_compatible = (
        (node != other.node)
        & (col("size") <= other.limit)
        & (other.size <= col("limit"))
    )
    return (
        candidates.filter(is_compatible)
        .select("node", other.node.alias("partner"))
        .distinct()
    )


def _cross_component_postings(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of signatures that span multiple components.

    Signatures with identical posting lists, such as those from one passage, share a ``circle`` key.
    ``is_outsider`` flags postings that are not in the posting list's largest component.
    """
    labelled = entries.join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node")), "held"
    )
    component_counts = labelled.groupBy("signature", "component").agg(
        count("*").alias("count"), bit_xor(xxhash64("node", "size")).alias("circle")
    )
    cross_signatures = component_counts.groupBy("signature").agg(
        bit_xor("circle").alias("circle"),
        F.max(struct("count", "component")).component.alias("main"),
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    cross_signatures = materialize(
        cross_signatures.filter(col("outsiders") > 0), "contested"
    )
    is_outsider = (col("component") != col("main")).alias("is_outsider")
    group_cols = (
        "circle",
        "holders",
        "outsiders",
        "node",
        "size",
        "component",
        is_outsider,
    )
    postings = (
        labelled.join(cross_signatures, "signature")
        .groupBy(*group_cols)
        .agg(F.max("limit").alias("limit"))
    )
    postings = materialize(postings, "disputed")
    release(labelled, cross_signatures)
    return postings


def _cross_component_pairs(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs that span two components and pass the bitmap filter.

    At least one set in each pair is flagged ``is_outsider``. The smaller set must also be within its
    own size limit, which is rare for sets that only share a passage.
    """
    bitmaps = build_set_bitmaps(sets.join(postings, "node", "left_semi"), threshold)
    bitmaps = materialize(bitmaps, "bitmaps")
    with_bitmaps = postings.join(bitmaps, ["node", "size"])
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["circle", "tier", "one_block", "other_block"]
    one = col("one")
    other = col("other")

    def build_join_side(name: str, condition: Column, **count_cols: str) -> DataFrame:
        """Hash each matching row to one block on its side and replicate it to all blocks on the other."""
        blocks = {}
        for side, count_col in count_cols.items():
            n_blocks = ceil(col(count_col) / POSTINGS_PER_BLOCK)
            all_blocks = explode(sequence(lit(0), n_blocks - 1))
            blocks[f"{side}_block"] = (
                pmod(xxhash64("node"), n_blocks) if side == name else all_blocks
            )
        posting = struct(
            "node", "size", "limit", "component", "unshared", "bits"
        ).alias(name)
        # The join output is far larger than its input, so Spark must not coalesce partitions by size.
        return (
            with_bitmaps.filter(condition)
            .withColumns(blocks)
            .select(*join_keys, posting)
            .repartition(n_partitions, *join_keys)
        )

    def join_blocks(
        larger_filter: Column, smaller_filter: Column, **count_cols: str
    ) -> DataFrame:
        can_be_smaller = col("is_own_tier") & (col("size") <= col("limit"))
        joined = build_join_side("one", larger_filter, **count_cols).join(
            build_join_side("other", smaller_filter & can_be_smaller, **count_cols),
            join_keys,
        )
        size_filter = (other["size"] <= least(one["size"], one.limit)) & (
            one["size"] <= other.limit
        )
        return joined.filter(
            size_filter
            & (one.component != other.component)
            & passes_bitmap_filter(one, other, threshold)
        )

    is_outsider = col("is_outsider")
    candidates = join_blocks(lit(True), is_outsider, one="holders", other="outsiders")
    candidates = candidates.union(
        join_blocks(is_outsider, ~is_outsider, one="outsiders", other="holders")
    )
    pairs = materialize(
        candidates.select("one.node", other.node.alias("partner")).distinct(),
        "crossing-pairs",
    )
    release(bitmaps)
    return pairs


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    token_sets = sets.select("node", "size", "tokens")
    joined = pairs.join(token_sets, "node").join(
        token_sets.toDF("partner", "other_size", "other_tokens"), "partner"
    )
    overlap = F.size(array_intersect("tokens", "other_tokens")).cast("bigint")
    total_size = col("size") + col("other_size")
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return joined.filter(is_similar).select("node", "partner")
