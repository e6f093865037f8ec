"""Extract the main text of web pages using per-host wrapper induction.

All pages of a host are aligned into a wrapper, which records for each text slot whether the text is
static, its link density and its average length. Each page is then matched against its wrapper. These
statistics and the semantic markup determine which slots form the article. The selection is computed
once per combination of the wrapper's optional nodes and reused for all pages that share it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
)

from deskloom.functions.expressions import ColumnOrName
from deskloom.llm.batches import limit_arrow_batch_size, iter_sorted_groups, utf8
from deskloom.llm.html_article import find_article_slots
from deskloom.llm.html_tokens import parse_page
from deskloom.llm.rows import packed, unpack_rows
from deskloom.llm.wrappers import (
    Node,
    dumps,
    generalise,
    loads,
    match,
    generalize_wrapper,
)
from deskloom.operators.joins import broadcast_if_small
from deskloom.sources.scratch import stage

# Nodes found on a smaller fraction of a host's pages, such as those with page-specific names, are not part of
# the template. The wrapper matches them as `#ANY`, and they are scored on their own text.
MIN_TEMPLATE_FRACTION = 0.005
# Each host's layouts are aligned in this many separate groups, and the partial wrappers are then merged.
GROUPS_PER_HOST = 256

_LAYOUT_SCHEMA = "host string, place bigint, wrapper binary"
_LAYOUTS_HELD_PER_TASK = 500
_WAYS_HELD_PER_HOST = 16


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
    return coalesce(lower(regexp_extract(url, pattern, 1)), lit(""))


def infer_wrappers(
    pages: DataFrame, least_share: float = MIN_TEMPLATE_FRACTION
) -> DataFrame:
    """Infer one `wrapper` per `host` from the `url` and `html` of all rows. Deserialize it with `wrappers.loads`.

    Pages with the same layout are aggregated map-side, and page text is never shuffled. Layouts are
    aligned in hash order, so the result does not depend on the input partitioning.
    """
    limit_arrow_batch_size(pages.sparkSession)
    pages = pages.select(extract_host("url").alias("host"), utf8("html").alias("html"))
    layouts = pages.mapInArrow(_aggregate_layouts, _LAYOUT_SCHEMA)
    for n_groups in (GROUPS_PER_HOST, 1):
        group = col("place") % n_groups
        layouts = (
            layouts.withColumns({"group": group, "key": concat_ws(" ", group, "host")})
            .repartition("key")
            .sortWithinPartitions("key", "place")
            .mapInArrow(partial(_align_groups, least_share=least_share), _LAYOUT_SCHEMA)
        )
    return stage(layouts.select("host", "wrapper"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace `text` with the article extracted from each row's full `html`, as space-joined blocks.

    `wrappers` is the output of `infer_wrappers`, and is inferred from `pages` by default. A page whose host
    has no wrapper acts as its own. Null, empty or boilerplate-only HTML produces an empty string. Pages
    without a URL are treated as one host. There is no limit on page length or nesting depth, and run time
    is roughly linear in page size. All rows are preserved, including duplicates; empty input gives empty output.
    """
    limit_arrow_batch_size(pages.sparkSession)
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_extractor = lru_cache(maxsize=128)(
            lambda wrapper: Extractor(wrapper and loads(wrapper))
        )
        for html_batch, wrapper_batch in batches:
            pairs = zip(html_batch.to_pylist(), wrapper_batch.to_pylist())
            texts = [
                get_extractor(wrapper).main_text(_decode_html(html))
                for html, wrapper in pairs
            ]
            yield pa.array(texts, pa.string())

    packed_df = packed(pages, host=extract_host("url"))
    packed_df = packed_df.join(
        broadcast_if_small(wrappers.select("host", "wrapper")), "host", "left"
    )
    return unpack_rows(
        packed_df.withColumn("text", extract(utf8("row.html"), "wrapper")), "text"
    )


class Extractor:
    """Extracts the main text from one host's pages using its wrapper."""

    def __init__(self, wrapper: Node | None):
        self.wrapper = wrapper
        self._chosen: dict[tuple, list[int]] = {}

    def main_text(self, html: str) -> str:
        page, blocks = parse_page(html)
        for page_node, matched in match(self.wrapper or page, page).items():
            page_node.pages, page_node.plain, page_node.linked = (
                matched.pages,
                matched.plain,
                matched.linked,
            )
            page_node.repeated |= matched.repeated
            page_node.fixed = (
                page_node.fixed if page_node.fixed == matched.fixed else None
            )
        # Matched nodes now carry the wrapper's statistics, so their page-specific text stays out of the cache key.
        nodes = page.walk()
        key = tuple(
            (n.token, len(n.children), n.repeated, n.pages, n.plain, n.linked, n.fixed)
            for n in nodes
        )
        if key not in self._chosen:
            if len(self._chosen) >= _WAYS_HELD_PER_HOST:
                self._chosen.clear()
            slots = find_article_slots(page)
            self._chosen[key] = [
                index for index, node in enumerate(nodes) if node in slots
            ]
        return " ".join(
            blocks[i]
            for i in sorted(
                i for index in self._chosen[key] for i in nodes[index].blocks
            )
        )


def main_text(html: str, wrapper: Node | None = None) -> str:
    """Extract the article of one page. Without a `wrapper`, the page acts as its own and has no static text."""
    return Extractor(wrapper).main_text(html)


def _decode_html(html: bytes) -> str:
    return html.decode("utf-8-sig", errors="replace")


def _aggregate_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition into one wrapper per host and layout, with the layout hash in `place`."""
    buffer: dict[tuple[str, int], Node] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = parse_page(_decode_html(html))[0]
            for slot in page.slots():
                slot.blocks.clear()
            key = host, zlib.crc32(page.shape().encode())
            buffer[key] = generalise(buffer[key], page) if key in buffer else page
        if len(buffer) >= _LAYOUTS_HELD_PER_TASK:
            yield _to_record_batch(buffer)
            buffer = {}
    if buffer:
        yield _to_record_batch(buffer)


def _align_groups(
    batches: Iterator[pa.RecordBatch], least_share: float
) -> Iterator[pa.RecordBatch]:
    for _, group_batches in iter_sorted_groups(batches, "key"):
        wrapper = None
        for _, layout_batches in iter_sorted_groups(group_batches, "place"):
            layout = None
            for batch in layout_batches:
                key = batch["host"][0].as_py(), batch["group"][0].as_py()
                for sample in map(loads, batch["wrapper"].to_pylist()):
                    layout = generalise(layout, sample) if layout else sample
            wrapper = (
                generalize_wrapper(generalise(wrapper, layout), least_share)
                if wrapper
                else layout
            )
        yield _to_record_batch({key: wrapper})


def _to_record_batch(wrappers: dict[tuple[str, int], Node]) -> pa.RecordBatch:
    hosts, sort_keys = map(list, zip(*wrappers))
    return pa.record_batch(
        {
            "host": hosts,
            "place": sort_keys,
            "wrapper": list(map(dumps, wrappers.values())),
        }
    )
