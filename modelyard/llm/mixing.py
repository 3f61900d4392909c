"""Sample a corpus to target source weights, allowing documents to belong to multiple sources.

Documents are aggregated by source pattern (their set of sources), and ``word_flow`` allocates each
pattern's words to its sources. A pattern's documents are then read in a seeded random order, for as
many epochs as it takes to fill that allocation.

This does not require a global sort. Documents are bucketed by their random draw, and cumulative bucket
sizes identify the *boundary* buckets in which a source's allocation ends. Only those few buckets are
shuffled and sorted. All other documents are resolved map-side, regardless of payload or source size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.llm.word_flow import allocate_capped_budget, solve_word_allocation
from modelyard.session import create_local_df
from modelyard.workspace import materialize

# Cap on the average bucket size. Below it, a pattern with n documents gets about sqrt(n) buckets.
DOCUMENTS_PER_BUCKET = 100_000
# Size limit for the routes table, which is computed on the driver and broadcast to every task.
MAX_ROUTE_BYTES = 64 * 2**20

Source = str | None
Weights = Mapping[Source, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_BYTES_PER_ARC = 128
_ROUTES_SCHEMA = (
    "sources array<string>, pattern int, buckets bigint, pattern_size bigint, routed bigint, "
    "arcs array<struct<source: string, source_size: bigint, target: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Mixture:
    """Configuration of a data mixture.

    ``weights`` maps sources to weights (0 if omitted), or is a callable that builds this mapping
    from the corpus's sources, sorted by code point with nulls last. The mixture has ``share`` times
    the corpus word count, and samples each document at most ``max_repeats`` times.
    """

    weights: Weights | Callable[[list[Source]], Weights]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "The share must not be negative, and max_repeats must be at least 1"
            )

    def weights_of(self, sources: list[Source]) -> list[float]:
        weights = self.weights(sources) if callable(self.weights) else self.weights
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative")
        return [weights.get(source, 0) for source in sources]


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns one row per input row with its id, the ``carry`` columns, ``size``, ``taken`` and ``shares``.
    ``size`` is the word count of the full text, split on ASCII whitespace. ``taken`` is the number of
    words sampled, including repeats, and is a multiple of ``size`` for all but one document per pattern.
    ``source_col`` holds a source name or an array of names. For each, ``shares`` contains the
    ``source``, its ``source_size`` and ``target``, and the words ``taken`` for that source.

    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.
    Each target is met to the nearest word, unless overlapping sources exhaust their shared documents.

    A null name is treated as a regular source. A null or empty array means no source, and the document
    is not sampled. Null or empty text has size 0. Ids may be null, and duplicate rows count separately.
    The result is independent of row order, and empty for empty input. Other columns are ignored.
    """
    sized_df = docs.select(
        struct(id_col, *carry).alias("own"),
        coalesce(regexp_count(text_col, lit(_WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
        _normalize_sources(docs, source_col).alias("sources"),
        uniform(0, 1, mixture.seed, id_col, text_col).alias("draw"),
    )
    sized_df = materialize(sized_df, "document-sizes")
    routes_df = create_local_df(
        docs.sparkSession,
        _compute_routes(_collect_source_patterns(sized_df), mixture),
        _ROUTES_SCHEMA,
    )
    with_pattern_df = sized_df.join(
        broadcast(routes_df.select("sources", "pattern", "buckets")), "sources"
    )
    bucket = floor(col("draw") * col("buckets"))
    bucketed_df = with_pattern_df.withColumn("bucket", bucket).drop(
        "sources", "buckets"
    )
    with_offsets_df = _with_word_offsets(bucketed_df, routes_df).join(
        broadcast(routes_df.drop("sources")), "pattern"
    )

    def compute_share(arc: Column) -> Column:
        return arc.withField(
            "taken", _words_taken_from_doc(arc.end) - _words_taken_from_doc(arc.start)
        ).dropFields("start", "end")

    taken = _words_taken_from_doc(col("routed")).alias("taken")
    return with_offsets_df.select(
        "own.*", "size", taken, transform("arcs", compute_share).alias("shares")
    )


def materialize_mixture(allocation_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Expand a :func:`mix_sources` result, which must include the text column, into the sampled rows.

    Each document yields one row per repeat, with a zero-based ``repeat`` index. A partial repeat is
    truncated to the remaining number of words. ``size`` is the word count of the output row.
    """
    n_repeats = expr("(taken + size - 1) div size")
    exploded_df = allocation_df.filter(col("taken") > 0).withColumn(
        "repeat", explode(sequence(lit(0), n_repeats - 1))
    )
    size = least("size", col("taken") - col("repeat") * col("size"))
    words_with_whitespace = regexp_extract_all(
        text_col, lit(rf"\G[\x20\x09-\x0D]*+{_WORD_PATTERN}"), 0
    )
    truncated_text = array_join(F.slice(words_with_whitespace, 1, size.cast("int")), "")
    text = when(size < col("size"), truncated_text).otherwise(col(text_col))
    return exploded_df.withColumns({text_col: text, "size": size}).drop(
        "taken", "shares"
    )


def _normalize_sources(docs: DataFrame, source_col: str) -> Column:
    if not isinstance(docs.schema[source_col].dataType, ArrayType):
        return array(col(source_col).cast("string"))
    return coalesce(
        array_sort(array_distinct(col(source_col).cast("array<string>"))), array()
    )


def _collect_source_patterns(sized_df: DataFrame) -> list[Row]:
    """Collect each pattern's ``sources``, ``size`` and ``documents``, after checking the size limit."""
    patterns_df = sized_df.groupBy("sources").agg(
        F.sum("size").alias("size"), count("*").alias("documents")
    )
    name_bytes = octet_length(concat_ws("", "sources"))
    (estimated_bytes,) = patterns_df.agg(
        F.sum(2 * name_bytes + _BYTES_PER_ARC * F.size("sources"))
    ).first()
    if (estimated_bytes or 0) > MAX_ROUTE_BYTES:
        raise ValueError(
            f"The sources combine in too many ways for {MAX_ROUTE_BYTES} bytes; group them"
        )
    return patterns_df.collect()


def _compute_routes(patterns: list[Row], mixture: Mixture) -> list[tuple]:
    """Build ``_ROUTES_SCHEMA`` rows, assigning consecutive ranges of each pattern's words to its sources."""
    source_names = sorted(
        {name for pattern in patterns for name in pattern.sources}, key=_nulls_last_key
    )
    index_by_name = {name: index for index, name in enumerate(source_names)}
    patterns = sorted(
        patterns, key=lambda pattern: list(map(_nulls_last_key, pattern.sources))
    )
    pattern_sources = [
        [index_by_name[name] for name in pattern.sources] for pattern in patterns
    ]
    source_sizes = [0] * len(source_names)
    for pattern, sources in zip(patterns, pattern_sources, strict=True):
        for source in sources:
            source_sizes[source] += pattern.size

    supplies = [pattern.size for pattern in patterns]
    caps = [mixture.max_repeats * size for size in source_sizes]
    targets = allocate_capped_budget(
        mixture.weights_of(source_names), caps, Fraction(mixture.share) * sum(supplies)
    )
    flows = solve_word_allocation(
        pattern_sources, supplies, list(map(round, targets)), mixture.max_repeats
    )
    routes = []
    for pattern_id, (pattern, allocation) in enumerate(
        zip(patterns, flows, strict=True)
    ):
        word_ranges = zip(
            allocation,
            pairwise(accumulate(allocation.values(), initial=0)),
            strict=True,
        )
        arcs = [
            (
                source_names[source],
                source_sizes[source],
                float(targets[source]),
                *bounds,
            )
            for source, bounds in word_ranges
        ]
        n_buckets = max(
            math.isqrt(pattern.documents),
            math.ceil(pattern.documents / DOCUMENTS_PER_BUCKET),
        )
        routes.append(
            (
                pattern.sources,
                pattern_id,
                n_buckets,
                pattern.size,
                sum(allocation.values()),
                arcs,
            )
        )
    return routes


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _with_word_offsets(docs: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Add ``offset``, the total word count of the pattern's documents with a smaller draw.

    The offset is exact only in boundary buckets. Documents between two boundary buckets are all
    sampled the same number of times, so they share the offset of the first of them.
    """

    def offset_from_boundary(boundary: Column) -> Column:
        return when(boundary.bucket < col("bucket"), boundary.end).when(
            boundary.bucket == col("bucket"), boundary.start
        )

    boundary_cols = {
        "offset": coalesce(array_max(transform("cuts", offset_from_boundary)), lit(0)),
        "is_cut": array_contains("cuts.bucket", col("bucket")).eqNullSafe(True),
    }
    boundaries_df = materialize(_find_boundary_buckets(docs, routes_df), "cut-buckets")
    flagged_df = (
        docs.join(broadcast(boundaries_df), "pattern", "left")
        .withColumns(boundary_cols)
        .drop("cuts")
    )
    offset_in_bucket = _preceding_word_count(
        Window.partitionBy("pattern", "bucket").orderBy("draw", "size", "own")
    )
    boundary_docs_df = flagged_df.filter("is_cut").withColumn(
        "offset", col("offset") + offset_in_bucket
    )
    return flagged_df.filter("NOT is_cut").unionByName(boundary_docs_df)


def _find_boundary_buckets(docs: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return each pattern's ``cuts``: the buckets in which an arc ends, so at most one per arc."""
    bucket_sizes_df = docs.groupBy("pattern", "bucket").agg(F.sum("size").alias("size"))
    ranges_df = bucket_sizes_df.withColumn(
        "start", _preceding_word_count(Window.partitionBy("pattern").orderBy("bucket"))
    )
    ranges_df = ranges_df.withColumn("end", col("start") + col("size"))
    arc_ends_df = routes_df.select(
        "pattern", transform("arcs", lambda arc: arc.end % _epoch_size()).alias("stops")
    )
    is_boundary = exists(
        "stops", lambda arc_end: (col("start") < arc_end) & (arc_end <= col("end"))
    )
    boundaries_df = ranges_df.join(broadcast(arc_ends_df), "pattern").filter(
        is_boundary
    )
    return boundaries_df.groupBy("pattern").agg(
        collect_list(struct("bucket", "start", "end")).alias("cuts")
    )


def _preceding_word_count(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _words_taken_from_doc(n_words: Column) -> Column:
    """Count how many of the first ``n_words`` words sampled from a pattern come from this document."""
    last_epoch_words = least(
        greatest(n_words % _epoch_size() - col("offset"), lit(0)), "size"
    )
    return call_function("div", n_words, _epoch_size()) * col("size") + last_epoch_words


def _epoch_size() -> Column:
    return greatest("pattern_size", lit(1))
