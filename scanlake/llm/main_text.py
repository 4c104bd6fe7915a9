"""Main text extraction for web pages, based on comparing pages from the same site.

Each host's DOM trees are merged into a site style tree by grouping on a hash of each node's path.
Entropy across the merged pages measures how much each node's content and presentation vary;
invariant parts are the site's template. Pages with the same layout have the same branches removed,
so each layout is pruned once. Only hashes and counts are grouped, after map-side aggregation, so no
single task processes an entire host.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from scanlake.functions.text import ascii_lower
from scanlake.llm.html_blocks import HEADING_TAGS, ParsedPage
from scanlake.llm.style_tree import flag_main_content_nodes
from scanlake.llm.texts import apply_text_udf, stage_texts
from scanlake.operators.frames import skew_safe_join
from scanlake.scratch import materialize

FIXED_SHARE, FIXED_PAGES = 0.8, 3
"""Minimum fraction and number of a node's pages on which a block must appear to be template text."""

_NODE_TYPE = pa.struct(
    {
        "path": pa.int64(),
        "style": pa.int64(),
        "parent": pa.int32(),
        "tag": pa.string(),
        "names": pa.string(),
        "is_clutter": pa.bool_(),
    }
)
_BLOCK_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "text": pa.string(),
        "wording": pa.int64(),
        "is_repeat": pa.bool_(),
        "size": pa.int32(),
        "unlinked": pa.int32(),
    }
)
_PARSED_PAGE_TYPE = pa.struct(
    {"nodes": pa.list_(_NODE_TYPE), "blocks": pa.list_(_BLOCK_TYPE)}
)
_NUMBER_PATTERN = re.compile("[0-9]+")
_MAX_LINEAR_SEARCH_SIZE = 1024


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    The text consists of the article's blocks in page order, with character references decoded and
    whitespace collapsed to single spaces. Boilerplate such as menus, adverts and comments is removed
    if it has low variation or weight across the host's pages, or if its markup identifies it. For a
    host with a single page, only weights and markup are available.

    Null pages, empty pages and pages without an article yield an empty text. Malformed markup is
    parsed on a best-effort basis, with no limit on page length or depth. Pages without a host are
    treated as one site. IDs may be null or duplicated; each input row produces one output row, and
    empty input gives empty output. Extra columns are ignored.
    """
    host = regexp_extract(coalesce("url", lit("")), "://([^/?#]*)", 1)
    parsed_page = apply_text_udf("html", _PARSED_PAGE_TYPE, lambda: _parse_html).alias(
        "parsed"
    )
    page_trees = stage_texts(
        pages.select("page_id", "url", ascii_lower(host).alias("host"), parsed_page)
        .select("page_id", "url", "host", "parsed.*")
        .withColumn("layout", xxhash64("host", "nodes.path")),
        "page_trees",
    )
    layouts_df = _prune_layouts(page_trees, style_tree(page_trees))
    main_blocks = col("kept")
    template_hashes = col("fixed")
    non_template_blocks = F.filter(
        main_blocks,
        lambda block: ~_sorted_array_contains(
            block["wording"], template_hashes[block["node"]]
        ),
    )
    # If most of an article recurs, the pages are duplicates rather than a template, so keep it all.
    output_blocks = when(
        2 * _sum_block_sizes(col("own")) > _sum_block_sizes(main_blocks), col("own")
    ).otherwise(main_blocks)
    return (
        skew_safe_join(page_trees, layouts_df, ["layout"], ["page_id", "url"])
        .withColumn(
            "kept", F.filter("blocks", lambda block: col("is_main")[block["node"]])
        )
        .withColumn("own", non_template_blocks)
        .select("page_id", "url", array_join(output_blocks["text"], " ").alias("text"))
    )


def style_tree(page_trees: DataFrame) -> DataFrame:
    """Return importance scores, ``own_size`` and sorted template text hashes (``fixed``) per ``node``.

    ``presentation`` is the entropy of the node's styles (its sequences of children), using its page
    count as the log base. ``content`` is one minus the length-weighted mean entropy of its text
    blocks across those pages, counting only text outside links.
    """
    style_counts_df = (
        page_trees.select("host", inline(arrays_zip("nodes.path", "nodes.style")))
        .groupBy(xxhash64("host", "path").alias("node"), "style")
        .count()
    )
    count, page_count = col("count"), col("pages")
    nodes_df = materialize(
        style_counts_df.groupBy("node")
        .agg(F.sum(count).alias("pages"), F.sum(count * log(count)).alias("sameness"))
        .withColumn(
            "presentation", 1 - try_divide("sameness", page_count * log(page_count))
        ),
        "style_nodes",
    )
    block_metadata = arrays_zip(
        *(f"blocks.{field.name}" for field in _BLOCK_TYPE if field.name != "text")
    )
    text_stats_df = (
        page_trees.select(
            "host", col("nodes.path").alias("paths"), inline(block_metadata)
        )
        .groupBy(xxhash64("host", col("paths")[col("node")]).alias("node"), "wording")
        .agg(
            count_if(~col("is_repeat")).alias("count"),
            F.sum("size").alias("total_size"),
            F.max("size").alias("size"),
            F.max("unlinked").alias("unlinked"),
        )
    )
    # Add one to the page count so that a site's only article, or its duplicates, does not score zero.
    entropy = log(count) / log(page_count + 1)
    is_template = count >= greatest(FIXED_SHARE * page_count, lit(FIXED_PAGES))
    content_stats_df = (
        skew_safe_join(
            text_stats_df, nodes_df.select("node", "pages"), ["node"], ["wording"]
        )
        .groupBy("node")
        .agg(
            (F.sum(col("unlinked") * (1 - entropy)) / F.sum("size")).alias("content"),
            F.sum("total_size").alias("total_size"),
            sort_array(collect_list(when(is_template, col("wording")))).alias("fixed"),
        )
    )
    # Round away floating-point differences from summation order, so ties break deterministically.
    return nodes_df.join(content_stats_df, "node", "left").select(
        "node",
        zeroifnull(col("total_size") / page_count).alias("own_size"),
        *(
            F.round(zeroifnull(name), 6).alias(name)
            for name in ("content", "presentation")
        ),
        coalesce("fixed", array()).alias("fixed"),
    )


def _prune_layouts(page_trees: DataFrame, node_scores: DataFrame) -> DataFrame:
    """Return per-node ``is_main`` flags and template text hashes (``fixed``) for each ``layout``."""
    markup_cols = ["parent", "tag", "names", "is_clutter"]
    nodes_df = (
        page_trees.select("layout", "host", posexplode("nodes").alias("number", "of"))
        .select("layout", "number", xxhash64("host", "of.path").alias("node"), "of.*")
        .drop("path", "style")
        .distinct()
    )
    node_features = struct(*markup_cols, "own_size", "content", "presentation").alias(
        "facts"
    )
    sorted_nodes = sort_array(collect_list(struct("number", node_features, "fixed")))
    layouts_df = (
        skew_safe_join(
            nodes_df, materialize(node_scores, "style_tree"), ["node"], ["layout"]
        )
        .groupBy("layout")
        .agg(sorted_nodes.alias("nodes"))
    )

    @arrow_udf("array<boolean>")
    def flag_main_nodes(batch: pa.Array) -> pa.Array:
        return pa.array(
            (flag_main_content_nodes(layout.as_py()) for layout in batch),
            pa.list_(pa.bool_()),
        )

    pruned_df = layouts_df.select(
        "layout", flag_main_nodes("nodes.facts").alias("is_main"), "nodes.fixed"
    )
    return stage_texts(pruned_df, "layouts")


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether an ascending array contains ``value``, using binary search for long arrays.

    Long arrays occur when a very large page is duplicated, which marks every block as template text.
    """

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    strides = lit([1 << bit for bit in reversed(range(31))])
    binary_search_match = (
        get(sorted_array, aggregate(strides, lit(0), advance_index)) == value
    )
    is_short = size(sorted_array) <= _MAX_LINEAR_SEARCH_SIZE
    return when(is_short, array_contains(sorted_array, value)).otherwise(
        binary_search_match
    )


def _sum_block_sizes(blocks: Column) -> Column:
    return aggregate(
        blocks, lit(0).cast("bigint"), lambda total, block: total + block["size"]
    )


def _parse_html(html: str) -> tuple[list[tuple], list[tuple]]:
    page, path_hashes = ParsedPage(html), []
    for node in page.nodes:
        parent_hash = path_hashes[node.parent] if path_hashes else 0
        path_hashes.append(
            _hash(
                f"{parent_hash} {node.tag} {node.position} {node.is_clutter} {node.names}"
            )
        )
    style_hashes = (
        _hash(str([path_hashes[child] for child in node.children]))
        for node in page.nodes
    )
    nodes = [
        (path_hash, style_hash, node.parent, node.tag, node.names, node.is_clutter)
        for path_hash, style_hash, node in zip(path_hashes, style_hashes, page.nodes)
    ]
    blocks, seen = [], set()
    for node_index, text, linked_length in page.blocks:
        # Mask numbers so that dates and counters do not change the hash. Links in headings count
        # as plain text, because a headline often links to its own page.
        text_hash = _hash(_NUMBER_PATTERN.sub("0", text))
        unlinked_length = len(text) - (
            0 if page.nodes[node_index].tag in HEADING_TAGS else linked_length
        )
        blocks.append(
            (
                node_index,
                text,
                text_hash,
                (node_index, text_hash) in seen,
                len(text),
                unlinked_length,
            )
        )
        seen.add((node_index, text_hash))
    return nodes, blocks


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1
