"""Extract the main text of web pages using a site style tree (based on Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, where containers with the same path share a node. Templates have the
same layout and text on every page, while articles differ. A node is therefore important if its presentation has high
entropy and its text is not repeated across pages. The tree is a table with one row per node, built by aggregation,
so the work for a host of any size is distributed across all executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from panelcast.llm.html_blocks import Node, Page
from panelcast.llm.tables import ScratchWorkspace
from panelcast.llm.words import slice_batches
from panelcast.operators.joins import join_skewed

PRESENTATION_WEIGHT = 0.2
_INT64 = pa.int64()
_STYLE_TYPE = pa.struct(
    [("node", _INT64), ("parent", _INT64), ("label", pa.string()), ("style", _INT64)]
)
_CONTENT_TYPE = pa.struct(
    [("node", _INT64), ("content", _INT64), ("chars", _INT64), ("plain_chars", _INT64)]
)
OUTLINE_SCHEMA = pa.schema(
    {
        "layout": pa.list_(_INT64),
        "styles": pa.list_(_STYLE_TYPE),
        "contents": pa.list_(_CONTENT_TYPE),
    }
)
SECTIONS_SCHEMA = pa.schema(
    {"layout": pa.list_(_INT64), "sections": pa.list_(pa.string())}
)


def extract_main_text(
    pages: DataFrame, min_importance_ratio: float = 0.35
) -> DataFrame:
    """Extract the article ``text`` and its length ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    A node's text is kept only if its importance exceeds ``min_importance_ratio`` times the site's maximum. The
    remaining blocks are joined with a single space. A page with no host, or the only page of its host, is scored on
    its markup alone. Null html, or a page with no remaining blocks, yields an empty text. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    scratch = ScratchWorkspace(pages.sparkSession)
    outlines = scratch.save(build_page_outlines(pages), "outlines")
    tree = scratch.save(build_site_style_tree(outlines), "style-tree")
    max_importance = tree.groupBy("site").agg(F.max("importance").alias("best"))
    is_main_content = (col("importance") > min_importance_ratio * col("best")).alias(
        "stays"
    )
    node_flags = join_skewed(tree, max_importance, ["site"]).select(
        "node", is_main_content
    )

    # Pages with the same layout share one mask, which keeps the table joined back to the pages small.
    layouts = outlines.select(_layout_key().alias("layout_key"), "layout").distinct()
    layout_nodes = layouts.select(
        "layout_key", posexplode("layout").alias("step", "node")
    )
    keep_mask = sort_array(collect_list(struct("step", "stays")))["stays"].alias(
        "stays"
    )
    masks = scratch.save(
        join_skewed(layout_nodes, node_flags, ["node"])
        .groupBy("layout_key")
        .agg(keep_mask),
        "masks",
    )
    total_mask_size = masks.agg(F.sum(size("stays"))).first()[0] or 0

    schema = "page_id long, url string, layout array<long>, sections array<string>"
    page_sections = (
        _with_site(pages)
        .mapInArrow(_extract_sections, schema)
        .withColumn("layout_key", _layout_key())
    )
    text = array_join(F.filter("sections", lambda _, i: col("stays")[i]), " ").alias(
        "text"
    )
    extracted = scratch.look_up(
        page_sections, masks, ["layout_key"], "left", total_mask_size
    ).select("page_id", "url", text)
    return extracted.withColumn("n_chars", char_length("text").cast("long"))


def build_page_outlines(pages: DataFrame) -> DataFrame:
    """Summarize each page as its ``layout`` and hashes of its nodes' ``styles`` and ``contents``, without the text.

    The layout lists nodes in the order their text appears. ``plain_chars`` excludes links, elements marked as
    boilerplate and, if the page marks an article, everything outside it.
    """
    return (
        _with_site(pages)
        .select("site", "html")
        .mapInArrow(_outline_batches, from_arrow_schema(OUTLINE_SCHEMA))
    )


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Return one row per ``site`` and ``node``, with its ``parent``, ``label``, number of ``pages`` and importance.

    ``presentation`` is the entropy of the node's styles, and ``content`` is one minus the mean entropy of its
    distinct texts across pages. Both use the node's page count as the log base, so they range from 0 to 1.
    ``importance`` is their weighted average, smoothed towards 1 for nodes with few pages, times the fraction of plain
    characters. Text directly in an ``article`` element is never treated as a template, however often it is duplicated.
    """
    node_styles = outlines.select(
        col("styles")[0]["node"].alias("site"), inline("styles")
    )
    style_counts = node_styles.groupBy("site", "node", "parent", "label", "style").agg(
        count("*").alias("uses")
    )
    nodes = style_counts.groupBy("site", "node", "parent", "label").agg(
        F.sum("uses").alias("pages"),
        (F.sum(col("uses") * ln("uses")) / F.sum("uses")).alias("style_repeats"),
    )
    text_counts = outlines.select(inline("contents")).groupBy(
        "node", "content", "chars"
    )
    text_counts = text_counts.agg(
        count("*").alias("uses"), avg("plain_chars").alias("plain_chars")
    )
    content_stats = text_counts.groupBy("node").agg(
        (F.sum(col("chars") * ln("uses")) / F.sum("chars")).alias("text_repeats"),
        (F.sum("plain_chars") / F.sum("chars")).alias("plain_share"),
    )

    def compute_diversity(repeats_col: str) -> Column:
        return 1 - coalesce(try_divide(repeats_col, ln("pages")), lit(0.0))

    tree = nodes.join(content_stats, "node", "left").withColumns(
        {
            "presentation": compute_diversity("style_repeats"),
            "content": compute_diversity("text_repeats"),
        }
    )
    weighted_score = PRESENTATION_WEIGHT * col("presentation") + (
        1 - PRESENTATION_WEIGHT
    ) * col("content")
    smoothed_score = (weighted_score * (col("pages") - 1) + 0.25) / (
        col("pages") - 0.75
    )
    importance = when(col("label").startswith("article"), 1.0).otherwise(
        smoothed_score
    ) * col("plain_share")
    return tree.withColumn("importance", coalesce(importance, lit(0.0))).drop(
        "style_repeats", "text_repeats"
    )


def _layout_key() -> Column:
    return unhex(sha2(col("layout").cast("string"), 256))


def _with_site(pages: DataFrame) -> DataFrame:
    host = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", 1
        )
    )
    site = (
        when(host != "", xxhash64(host))
        .otherwise(xxhash64("page_id", "html"))
        .alias("site")
    )
    return pages.select(
        col("page_id").cast("long"), "url", site, col("html").cast("binary")
    )


def _parse_pages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Page, dict[Node | None, int]]]:
    """Yield each parsed page with its node ids, which hash the site and the label path from the root."""
    for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
        page = Page((html or b"").decode("utf-8-sig", errors="replace"))
        node_ids = {}
        for node in page.nodes:
            node_ids[node] = _hash_text(node.label, node_ids.get(node.parent, site))
        yield page, node_ids


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _outline_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        yield pa.RecordBatch.from_pylist(
            [_build_outline(*parsed) for parsed in _parse_pages(batch)], OUTLINE_SCHEMA
        )


def _build_outline(page: Page, node_ids: dict[Node | None, int]) -> dict[str, list]:
    article_boilerplate_depth = min(
        (block.furniture for block in page.blocks if block.in_article), default=None
    )
    # A boilerplate marker that encloses all of a page's text, including the article, is just a layout wrapper.
    wrapper_depth = (
        (article_boilerplate_depth or 0)
        if all(block.furniture for block in page.blocks)
        else 0
    )
    contents = {}
    for node, text, link_chars, boilerplate_depth, in_article in page.blocks:
        is_plain = boilerplate_depth == wrapper_depth and in_article == (
            article_boilerplate_depth == wrapper_depth
        )
        contents[node, text] = (
            node_ids[node],
            _hash_text(text),
            len(text),
            (len(text) - link_chars) * is_plain,
        )
    return {
        "layout": [
            node_ids[node] for node, _ in groupby(block.node for block in page.blocks)
        ],
        "styles": [
            (
                node_ids[node],
                node_ids.get(node.parent),
                node.label,
                _hash_text(" ".join(node.style)),
            )
            for node in page.nodes
        ],
        "contents": list(contents.values()),
    }


def _extract_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's layout and text sections. Re-parsing is cheaper than storing the text between passes."""
    for batch in slice_batches(batches, "html"):
        rows = []
        for page, node_ids in _parse_pages(batch):
            runs = groupby(page.blocks, lambda block: node_ids[block.node])
            sections = [
                (node_id, " ".join(block.text for block in run))
                for node_id, run in runs
            ]
            rows.append(
                {
                    "layout": [node_id for node_id, _ in sections],
                    "sections": [text for _, text in sections],
                }
            )
        sections_batch = pa.RecordBatch.from_pylist(rows, SECTIONS_SCHEMA)
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *sections_batch.columns],
            ["page_id", "url", *SECTIONS_SCHEMA.names],
        )
