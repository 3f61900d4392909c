"""Extract the main text of web pages using per-host wrapper induction.

Only outlines (a page's tags and the digests of its texts) are shuffled. A host's distinct outlines are
hash-partitioned into buckets (``lots``), each bucket is aligned into a wrapper, and buckets of wrappers
are merged in further rounds until one wrapper per host remains. This spreads a skewed host, even one with
a third of all pages, over many tasks, and each round's buckets and their order depend only on the pages.
Each page is then matched against its host's wrapper to classify its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from modelyard.llm.main_content import extract_article_blocks
from modelyard.llm.markup import read_page
from modelyard.llm.wrappers import Wrapper, get_tag_name
from modelyard.operators.joins import skew_aware_left_join
from modelyard.tasks import Batches, map_batches, ship_package
from modelyard.workspace import materialize, release

MEMBERS_PER_LOT = 256
# Ids and classes found on a smaller fraction of a host's pages are page-specific (anchors, for example).
# Their elements are aligned by tag alone, so that a wrapper does not grow with every page.
TEMPLATE_LABEL_MIN_FRACTION = 0.01

_OUTLINES_SCHEMA = "host string, labels array<string>, parents binary, blocks binary"
_WRAPPERS_SCHEMA = (
    "host string, lots bigint, member bigint, pages bigint, wrapper binary"
)


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one materialized row per ``host``, with its count of distinct ``pages`` and its ``wrapper``.

    ``str(Wrapper.from_bytes(wrapper))`` shows the wrapper expression. Pages without a host are skipped.
    """
    host_pages = pages.select(_host_column(url_col), _html_column(html_col)).filter(
        col("host").isNotNull()
    )
    outlines = materialize(
        map_batches(host_pages, _parse_outlines, _OUTLINES_SCHEMA).distinct(),
        "outlines",
    )
    hosts = materialize(_find_template_labels(outlines), "hosts")
    members = skew_aware_left_join(outlines, hosts, "host", "pages").select(
        *outlines.columns,
        array_except("labels", "template_labels").alias("own_labels"),
        xxhash64(*outlines.columns).alias("member"),
        "lots",
    )
    wrappers = _run_alignment_round(members, _add_page)
    max_buckets = (hosts.agg(F.max("pages")).first()[0] or 0) / MEMBERS_PER_LOT
    while max_buckets > 1:
        wrappers = _run_alignment_round(wrappers, _merge_wrapper)
        max_buckets = max_buckets / MEMBERS_PER_LOT
    wrappers = materialize(wrappers.select("host", "pages", "wrapper"), "wrappers")
    release(outlines, hosts)
    return wrappers


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per input row with its id, its url and the ``text`` of its article.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined by
    a space in page order. Null or empty HTML gives an empty string, and there is no limit on page length
    or nesting depth. A page with no host, or whose host is missing from ``wrappers`` (default: inferred
    from ``pages``), is extracted without a template. Duplicate pages do not cause their text to be treated
    as template text. The result is independent of row order and partitioning. Ids may be null or
    duplicated, other columns are ignored, and an empty input gives an empty result.
    """
    ship_package(pages.sparkSession)
    wrappers = (
        infer_wrappers(pages, url_col, html_col) if wrappers is None else wrappers
    )
    passthrough = struct(id_col, url_col).alias("own")
    joined = skew_aware_left_join(
        pages.select(passthrough, _host_column(url_col), _html_column(html_col)),
        wrappers,
        "host",
        "pages",
    )
    text = arrow_udf(_extract_text_batch, "string")("html", "wrapper")
    return joined.select("own.*", text.alias("text"))


def extract_page_text(source: str, wrapper: Wrapper | None = None) -> str:
    """Extract the article text from a single page."""
    return " ".join(extract_article_blocks(read_page(source), wrapper or Wrapper()))


def _find_template_labels(outlines: DataFrame) -> DataFrame:
    """Return each host's ``pages`` and ``template_labels``, with ``lots`` initialised to ``pages``."""
    labels = outlines.select("host", explode(array_distinct("labels")).alias("label"))
    page_counts = outlines.groupBy("host").agg(count("*").alias("pages"))
    is_shared = col("count") >= greatest(
        lit(2), TEMPLATE_LABEL_MIN_FRACTION * col("pages")
    )
    by_host = (
        labels.groupBy("host", "label")
        .count()
        .join(page_counts, "host")
        .groupBy("host", "pages")
    )
    hosts = by_host.agg(
        collect_list(when(is_shared, col("label"))).alias("template_labels")
    )
    return hosts.withColumn("lots", col("pages"))


def _run_alignment_round(
    members: DataFrame, add: Callable[[Wrapper, dict], None]
) -> DataFrame:
    """Hash each host's members into fewer buckets and align each into one member of the next round."""
    n_buckets = ceil(col("lots") / MEMBERS_PER_LOT)
    bucketed = members.withColumns(
        {"lots": n_buckets, "lot": pmod("member", n_buckets)}
    )
    # Outlines are small but slow to align, so fix the partition count to stop AQE coalescing by size.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = bucketed.repartition(n_partitions, "host", "lot").sortWithinPartitions(
        "host", "lot", "member"
    )
    return map_batches(sorted_df, partial(_align_groups, add), _WRAPPERS_SCHEMA)


def _align_groups(add: Callable[[Wrapper, dict], None], batches: Batches) -> Batches:
    def align_group(key: tuple, members: Iterable[dict]) -> tuple:
        wrapper = Wrapper()
        for member in members:
            add(wrapper, member)
        return *key, wrapper.pages, wrapper.to_bytes()

    rows = (row for batch in batches for row in batch.to_pylist())
    wrapper_rows = (
        align_group(*group)
        for group in groupby(rows, itemgetter("host", "lots", "lot"))
    )
    for chunk in batched(wrapper_rows, MEMBERS_PER_LOT):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)),
            ["host", "lots", "member", "pages", "wrapper"],
        )


def _add_page(wrapper: Wrapper, outline: dict) -> None:
    page_specific_labels = set(outline["own_labels"])
    wrapper.add_page(
        [
            get_tag_name(label) if label in page_specific_labels else label
            for label in outline["labels"]
        ],
        np.frombuffer(outline["parents"], "<i4").tolist(),
        np.frombuffer(outline["blocks"], "<u8").reshape(-1, 4).tolist(),
    )


def _merge_wrapper(wrapper: Wrapper, row: dict) -> None:
    wrapper.add(Wrapper.from_bytes(row["wrapper"]))


def _parse_outlines(batches: Batches) -> Batches:
    def parse_outline(source: pa.Scalar) -> tuple:
        page = read_page(_decode_html(source))
        blocks = np.array(page.digested_blocks(), "<u8")
        return page.labels, np.array(page.parents, "<i4").tobytes(), blocks.tobytes()

    for batch in filter(len, batches):
        columns = zip(*map(parse_outline, batch["html"]), strict=True)
        yield pa.record_batch(
            [batch["host"], *columns], ["host", "labels", "parents", "blocks"]
        )


def _host_column(url_col: str) -> Column:
    host = regexp_extract(
        lower(url_col), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1
    )
    return nullif(host, lit("")).alias("host")


def _html_column(html_col: str) -> Column:
    return coalesce(col(html_col).cast("binary"), lit(b"")).alias("html")


def _decode_html(source: pa.Scalar) -> str:
    return source.as_py().decode(errors="replace")


def _extract_text_batch(sources: pa.Array, wrappers: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(maxsize=256)(Wrapper.from_bytes)
    texts = (
        extract_page_text(
            _decode_html(source),
            load_wrapper(wrapper.as_py()) if wrapper.is_valid else None,
        )
        for source, wrapper in zip(sources, wrappers, strict=True)
    )
    return pa.array(texts, pa.string())
