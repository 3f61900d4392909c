"""License notice detection with MinHash LSH over sliding windows, using only Spark built-in functions.

Words are lowercased runs of letters and digits, and shingles are word n-grams. A passage matches a
template if it contains a given fraction of the template's distinct shingles.

Recall guarantee: edits that preserve ``need`` of a template's ``n`` shingles leave a contiguous run
of at least ``need / (n - need + 1)`` shingles. Every such run is indexed as a *segment*, and windows
overlap enough for the segment to fit entirely within one of them. Their Jaccard similarity ``J`` is
then at least the segment size divided by the window size, and each segment gets enough bands ``b``
of ``r`` rows for ``1 - (1 - J ** r) ** b`` to reach the target recall.

Documents are never shuffled. Windows are broadcast-joined to the index, and only the passages around
hash collisions go on to verification. An insertion splits a notice across different candidate
passages, so overlapping passages are also merged and verified together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    last,
    least,
    lit,
    log1p,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.functions.arrays import array_literal
from modelyard.llm.license_templates import NOTICES
from modelyard.workspace import materialize

MAX_INDEX_BYTES = 128 * 2**20

_INDEX_ROW_BYTES = 64
# Minimum segment-to-window similarity at which the more selective two-row bands are affordable.
_TWO_ROW_SIMILARITY = 0.6


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. A window of ``window`` shingles starts every ``stride`` words; see the module docs."""

    shingle_words: int = 3
    window: int = 6
    stride: int = 3
    containment: float = 0.8
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            1 < self.stride <= self.window
            and 0 < self.containment <= 1 > self.recall > 0
        ):
            raise ValueError(f"No bands can give these settings: {self}")


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the standard notices of common licenses as ``(license, text)`` rows."""
    rows = [
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, text in NOTICES
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def find_notices(
    docs: DataFrame,
    templates: DataFrame,
    settings: ScanSettings = ScanSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per notice: the id, ``license``, ``containment`` and span ``[first_word, end_word)``.

    ``templates`` has columns ``(license, text)``. Templates with a null field or too few words for a
    shingle are ignored. Overlapping matches are deduplicated by most shared shingles, then highest
    containment, then ascending license name. Null and empty texts produce no notices. Rows with the
    same id, including null, are treated as one document. Long texts are never truncated and may
    contain any number of notices. Other columns are ignored, and an empty input produces no rows.
    """
    prepared_templates = _prepare_templates(templates, settings)
    index = materialize(
        _build_band_index(prepared_templates, settings), "license-index"
    )
    bands = _collect_active_bands(index, prepared_templates)
    texts = docs.select(
        col(id_col).alias("id"), _tokenize(col(text_col)).alias("words")
    )
    candidates = _retrieve_candidates(texts, index, bands, settings)
    passage_hits = materialize(
        _match_shingles(candidates, prepared_templates, settings), "license-hits"
    )
    single_matches = _filter_by_containment(
        _with_matching_parts(passage_hits).withColumn("hits", explode("parts")),
        settings,
    )
    merged_matches = _filter_by_containment(
        _merge_overlapping_passages(passage_hits), settings
    )
    matches = single_matches.unionByName(
        _drop_bridging_matches(
            merged_matches, _deduplicate_overlapping_matches(single_matches)
        )
    )
    return _deduplicate_overlapping_matches(matches).withColumnRenamed("id", id_col)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    settings: ScanSettings = ScanSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row: its id, sorted ``licenses``, ``n_notices`` and max ``containment``.

    Documents without a notice get an empty list, 0 and 0. See :func:`find_notices` for details.
    """
    notices = find_notices(docs, templates, settings, id_col, text_col)
    summary = notices.groupBy(col(id_col).alias("found_id")).agg(
        array_sort(collect_set("license")).alias("licenses"),
        count("*").alias("n_notices"),
        F.max("containment").alias("containment"),
    )
    ids = docs.select(col(id_col).alias("id"))
    return ids.join(summary, col("id").eqNullSafe(col("found_id")), "left").select(
        col("id").alias(id_col),
        coalesce("licenses", array()).alias("licenses"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def min_bands_for_recall(
    similarity: Column, rows_per_band: Column, recall: float
) -> Column:
    """Return the minimum number of bands for sets of this ``similarity`` to collide with probability ``recall``."""
    return ceil(log1p(lit(-recall)) / log1p(-F.pow(similarity, rows_per_band))).cast(
        "int"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column, width: int) -> Column:
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _with_shingle_hashes(
    df: DataFrame, settings: ScanSettings, length: Column | None
) -> DataFrame:
    """Add a hash column for each shingle of the window at ``start``.

    If ``length`` is given, only that many shingles are used and the last is repeated as padding.
    Separate columns, unlike arrays and lambdas, keep the MinHash computation in generated code.
    """

    def shingle_hash(offset: int) -> Column:
        first_word = col("start") + (
            offset if length is None else least(lit(offset), length - 1)
        )
        return xxhash64(
            *(get("words", first_word + n) for n in range(settings.shingle_words))
        )

    return df.withColumns(
        {f"shingle_{n}": shingle_hash(n) for n in range(settings.window)}
    )


def _salted_hashes(salt: Column, settings: ScanSettings) -> list[Column]:
    return [
        xxhash64(col(f"shingle_{n}").bitwiseXOR(salt)) for n in range(settings.window)
    ]


def _band_key(settings: ScanSettings) -> Column:
    """Compute the LSH bucket key. ``band`` is a random salt, which is odd for two-row bands."""
    band = col("band")
    first_minhash = least(*_salted_hashes(band, settings))
    second_minhash = least(*_salted_hashes(bitwise_not(band), settings))
    return first_minhash.bitwiseXOR(
        when(band.bitwiseAND(1) == 1, second_minhash).otherwise(0)
    )


def _min_shingle_position(settings: ScanSettings) -> Column:
    """Return the word offset of the shingle that produced the band's first MinHash value."""
    hashes = _salted_hashes(col("band"), settings)
    argmin = array_position(array(*hashes), least(*hashes)) - 1
    return (col("start") + argmin).cast("int")


def _prepare_templates(templates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Deduplicate templates and add their ``shingles`` and the minimum count for a match (``need``)."""
    tokenized = (
        templates.select("license", _tokenize(col("text")).alias("words"))
        .dropna()
        .distinct()
    )
    shingles = array_distinct(_shingles(col("words"), settings.shingle_words))
    min_shared = ceil(F.round(size(shingles) * settings.containment, 9))
    valid_templates = tokenized.filter(size("words") >= settings.shingle_words)
    columns = {
        "template": xxhash64("license", "words"),
        "shingles": shingles,
        "need": min_shared,
    }
    return materialize(valid_templates.withColumns(columns), "license-templates")


def _build_band_index(
    prepared_templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the band keys of all segments, each with the template ``offset`` of its MinHash shingle."""
    n_shingles = size("words") - settings.shingle_words + 1
    min_run_length = ceil(col("need") / (n_shingles - col("need") + 1)).cast("int")
    length = least(min_run_length, lit(settings.window - settings.stride + 1))
    starts = prepared_templates.withColumn(
        "start", explode(sequence(lit(0), n_shingles - length))
    )
    segments = _with_shingle_hashes(starts, settings, length)

    similarity = (
        size(array_distinct(array(*_salted_hashes(lit(0), settings)))) / settings.window
    )
    rows_per_band = when(similarity >= _TWO_ROW_SIMILARITY, 2).otherwise(1)
    bands = transform(
        sequence(
            lit(1), min_bands_for_recall(similarity, rows_per_band, settings.recall)
        ),
        lambda i: shiftleft(xxhash64(i, rows_per_band), 1) + rows_per_band - 1,
    )
    band_keys = segments.withColumn("band", explode(bands)).select(
        "band",
        _band_key(settings).alias("key"),
        "template",
        _min_shingle_position(settings).alias("offset"),
        size("words").alias("n_words"),
    )
    return band_keys.distinct()


def _collect_active_bands(index: DataFrame, prepared_templates: DataFrame) -> list[int]:
    """Return the distinct bands in the index, raising if it is too large to broadcast."""
    n_keys, bands = index.agg(count("*"), collect_set("band")).first()
    text_bytes = prepared_templates.agg(
        F.sum(octet_length(array_join("shingles", " ")))
    ).first()[0]
    if n_keys * _INDEX_ROW_BYTES + (text_bytes or 0) > MAX_INDEX_BYTES:
        raise ValueError(
            "The templates are too many to broadcast; scan for them in several parts"
        )
    return sorted(bands, key=lambda band: (band % 2, band))


def _retrieve_candidates(
    texts: DataFrame, index: DataFrame, bands: list[int], settings: ScanSettings
) -> DataFrame:
    """Return the candidate passage for each template collision, padded to allow for inserted words."""
    last_start = greatest(size("words") - settings.shingle_words, lit(0))
    starts = sequence(lit(0), last_start, lit(settings.stride))
    windows = _with_shingle_hashes(
        texts.withColumn("start", explode(starts)), settings, None
    )
    collisions = (
        windows.withColumn("band", explode(array_literal(bands, "bigint")))
        .withColumn("key", _band_key(settings))
        .join(broadcast(index.drop("band")), "key")
    )
    # All collisions within an unedited notice give the same start offset, so they deduplicate to one row.
    notice_start = _min_shingle_position(settings) - col("offset")
    padding = ceil(col("n_words") * (1 - settings.containment)).cast("int")
    aligned = collisions.withColumn("first", greatest(notice_start - padding, lit(0)))
    passage = F.slice("words", col("first") + 1, col("n_words") + 2 * padding)
    return aligned.select(
        "id", "template", "first", array_join(passage, " ").alias("passage")
    ).distinct()


def _match_shingles(
    candidates: DataFrame, prepared_templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Find the shingles each passage shares with its template (``hits``), comparing text, not hashes.

    Each hit has its offset in the document (``word``) and its position among the template's shingles
    (``place``). ``opens`` is true if the shingle only occurs early enough in the template to start a match.
    """
    all_shingles = _shingles(col("words"), settings.shingle_words)
    suffix = F.slice(
        all_shingles, (size("shingles") - col("need") + 2).cast("int"), size("words")
    )
    templates = prepared_templates.withColumn(
        "openings", array_except("shingles", suffix)
    ).drop("words")

    def build_hit(shingle: Column, i: Column) -> Column:
        return struct(
            (col("first") + i).cast("bigint").alias("word"),
            array_position("shingles", shingle).alias("place"),
            array_contains("openings", shingle).alias("opens"),
        )

    hits = transform(_shingles(col("passage"), settings.shingle_words), build_hit)
    passages = candidates.withColumn("passage", split("passage", " "))
    return passages.join(broadcast(templates), "template").select(
        "id",
        "template",
        "license",
        "need",
        size("shingles").alias("n_shingles"),
        "first",
        (col("first") + size("passage")).alias("end"),
        F.filter(hits, lambda hit: hit.place > 0).alias("hits"),
    )


def _merge_overlapping_passages(passage_hits: DataFrame) -> DataFrame:
    """Merge overlapping passages and return each group's matching parts, or all its hits if none match."""
    window = Window.partitionBy("id", "template").orderBy("first")
    prev_max_end = F.max("end").over(window.rangeBetween(Window.unboundedPreceding, -1))
    group_start = when(coalesce(prev_max_end, lit(-1)) < col("first"), col("first"))
    grouped = passage_hits.withColumn("opens", group_start).withColumn(
        "run", F.max("opens").over(window)
    )
    merged = grouped.groupBy(
        "id", "template", "license", "need", "n_shingles", "run"
    ).agg(sort_array(array_distinct(flatten(collect_list("hits")))).alias("hits"))
    parts = when(size("parts") > 0, col("parts")).otherwise(array("hits"))
    return _with_matching_parts(merged).withColumn("hits", explode(parts))


def _with_matching_parts(passage_hits: DataFrame) -> DataFrame:
    """Split the hits wherever the template restarts, and add the ``parts`` that meet the match threshold.

    This keeps adjacent notices separate. Rows with too few hits for any match are dropped.
    """
    hits, bounds = col("hits"), col("bounds")

    def is_boundary(i: Column) -> Column:
        current = get(hits, i)
        previous = get(hits, i - 1)
        return (
            isnull(current)
            | isnull(previous)
            | (current.opens & (current.place <= previous.place))
        )

    def slice_part(start: Column, i: Column) -> Column:
        return F.slice(hits, start + 1, coalesce(get(bounds, i + 1), start) - start)

    matching_parts = F.filter(
        transform(bounds, slice_part),
        lambda part: size(_distinct_template_positions(part)) >= col("need"),
    )
    eligible = passage_hits.filter(size(hits) >= col("need"))
    with_bounds = eligible.withColumn(
        "bounds", F.filter(sequence(lit(0), size(hits)), is_boundary)
    )
    return with_bounds.withColumn("parts", matching_parts)


def _distinct_template_positions(hits: Column) -> Column:
    return array_distinct(hits.place)


def _filter_by_containment(
    passage_hits: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Keep the rows that meet the containment threshold and compute their word spans."""
    hits = col("hits")
    last_new_idx = array_position(hits.place, element_at("shared", -1)).cast("int") - 1
    # A template may end with repeats of earlier shingles, so extend the match to the next gap.
    run_offset = get(hits, col("last_new")).word - col("last_new")
    last_hit = element_at(F.filter(hits, lambda hit, i: hit.word - i == run_offset), -1)
    matches = passage_hits.withColumn(
        "shared", _distinct_template_positions(hits)
    ).filter(size("shared") >= col("need"))
    return matches.withColumn("last_new", last_new_idx).select(
        "id",
        "license",
        size("shared").alias("n_shared"),
        (size("shared") / col("n_shingles")).alias("containment"),
        element_at(hits, 1).word.alias("first_word"),
        (last_hit.word + settings.shingle_words).alias("end_word"),
    )


def _drop_bridging_matches(merged_matches: DataFrame, notices: DataFrame) -> DataFrame:
    """Drop merged matches that span two notices when at least one of them has a different license.

    Notices do not overlap, so only the most recently started notice can contain a given word offset.
    """
    spans = notices.select(
        "id", struct("license", "first_word", "end_word").alias("notice")
    )
    is_match = isnull("notice")

    def find_notice_at(offset: Column) -> Column:
        window = Window.partitionBy("id").orderBy(
            coalesce("notice.first_word", offset), is_match
        )
        last_notice = last("notice", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return when(offset < last_notice.end_word, last_notice)

    endpoint_notices = {
        "head": find_notice_at(col("first_word")),
        "tail": find_notice_at(col("end_word") - 1),
    }
    head, tail = col("head"), col("tail")
    is_bridging = (head != tail) & (
        (head.license != col("license")) | (tail.license != col("license"))
    )
    annotated = merged_matches.unionByName(spans, allowMissingColumns=True).withColumns(
        endpoint_notices
    )
    return annotated.filter(is_match & ~is_bridging.eqNullSafe(True)).select(
        merged_matches.columns
    )


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy("id").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        coalesce(prev_max_end, lit(0)) <= col("first_word"), col("first_word")
    )
    grouped = matches.withColumn("opens", group_start).withColumn(
        "notice", F.max("opens").over(window)
    )
    match = struct("license", "containment", "first_word", "end_word")
    sort_key = struct(
        -col("n_shared"), -col("containment"), "license", "first_word", "end_word"
    )
    best_matches = grouped.groupBy("id", "notice").agg(
        min_by(match, sort_key).alias("match")
    )
    return best_matches.select("id", "match.*")
