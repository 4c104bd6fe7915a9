"""Identify the subtrees of a site style tree that contain the main content.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", 2003. A node's
importance measures how much its content and presentation vary across pages. A subtree's importance
combines that of its root with that of its child subtrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from scanlake.llm.html_blocks import BOILERPLATE_TAGS, PROSE_TAGS, TABLE_TAGS

ATTENUATION = 0.9
"""The fraction of a subtree's importance that comes from content rather than presentation."""

LOW_IMPORTANCE = 0.45
"""A subtree is noise if its importance is below this fraction of the article's."""

LOW_WEIGHT = 0.25
"""Outside the article, a subtree is noise if its weight is below this fraction of a sibling's."""


@dataclass(eq=False)
class StyleNode:
    """A style tree node, with statistics for it and its subtree aggregated over the site's pages.

    ``content`` and ``presentation`` are the node's own importance scores, from 0 to 1. ``own_size``
    is the mean length of its direct text. ``weight`` is the subtree's size times its importance.
    """

    parent: int
    tag: str
    names: str
    is_clutter: bool
    own_size: float
    content: float
    presentation: float
    children: list[StyleNode] = field(default_factory=list)
    size: float = 0.0
    weight: float = 0.0
    headline_importance: float = 0.0

    @property
    def importance(self) -> float:
        return self.weight / self.size if self.size else 0.0

    @property
    def is_plain_text(self) -> bool:
        return not self.names and (self.tag in PROSE_TAGS or self.tag in TABLE_TAGS)


def flag_main_content_nodes(records: Sequence[dict]) -> list[bool]:
    """Return whether to keep the direct text of each node in a page layout, given parents first."""
    nodes = [StyleNode(**record) for record in records]
    _propagate_importance(nodes)
    root = nodes[0]
    top_content_node = max(
        _collect_subtree(root), key=lambda node: node.own_size * node.content
    )
    threshold = LOW_IMPORTANCE * top_content_node.content
    content_nodes = set()
    stack = [(root, False)] if root.weight else []
    while stack:
        node, in_article = stack.pop()
        in_article = in_article or _is_article(node, threshold)
        if in_article:
            # Static subheadings and table labels repeat on every page but are part of the article.
            children = [
                child
                for child in node.children
                if _belongs_to_article(child, threshold)
            ]
            if node.is_plain_text or node.content >= threshold:
                content_nodes.add(node)
        else:
            children = _select_article_children(node, threshold)
        stack += [(child, in_article) for child in children]
    return [node in content_nodes for node in nodes]


def _propagate_importance(nodes: Sequence[StyleNode]) -> None:
    """Link nodes to their parents and aggregate importance bottom-up, excluding boilerplate."""
    wrapper_indices = _find_page_wrappers(nodes)
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        node.children.reverse()
        node.size += node.own_size
        node.weight += node.own_size * node.content
        if node.weight:
            node.weight += (
                (1 - ATTENUATION) * node.presentation * (node.size - node.weight)
            )
        if node.tag == "h1":
            node.headline_importance = node.importance
        if index and (index in wrapper_indices or not node.is_clutter):
            parent = nodes[node.parent]
            parent.children.append(node)
            parent.size += node.size
            parent.weight += node.weight
            parent.headline_importance = max(
                parent.headline_importance, node.headline_importance
            )


def _find_page_wrappers(nodes: Sequence[StyleNode]) -> set[int]:
    """Return the indices of elements that contain a headline and most of the page's text.

    Forms and named elements that wrap the page like this must not be treated as boilerplate.
    """
    sizes = [node.own_size for node in nodes]
    has_headline = [node.tag in ("h1", "main") for node in nodes]
    for index in reversed(range(1, len(nodes))):
        sizes[nodes[index].parent] += sizes[index]
        has_headline[nodes[index].parent] |= has_headline[index]
    excluded_tags = BOILERPLATE_TAGS - {"form"} | {"header"}
    return {
        index
        for index, node in enumerate(nodes)
        if has_headline[index]
        and 2 * sizes[index] > sizes[0]
        and node.tag not in excluded_tags
    }


def _collect_subtree(root: StyleNode) -> list[StyleNode]:
    nodes = [root]
    for node in nodes:
        nodes += node.children
    return nodes


def _is_article(node: StyleNode, threshold: float) -> bool:
    """Return whether the node is an ``<article>``, or directly contains a headline or enough prose."""
    prose_children = [child for child in node.children if child.tag in PROSE_TAGS]
    direct_weight = node.own_size * node.content + sum(
        child.weight for child in prose_children
    )
    has_headline = any(
        child.tag == "h1" and child.importance >= threshold for child in prose_children
    )
    has_article_child = any(
        child.tag in ("article", "main") and child.weight for child in node.children
    )
    return node.tag == "article" or (
        not has_article_child
        and (has_headline or direct_weight >= LOW_WEIGHT * node.weight)
    )


def _belongs_to_article(node: StyleNode, threshold: float) -> bool:
    is_link_list = node.tag in ("ul", "ol") and not node.weight
    return node.importance >= threshold or (node.is_plain_text and not is_link_list)


def _select_article_children(node: StyleNode, threshold: float) -> list[StyleNode]:
    """Return the children that contain all or part of the article."""
    children = [child for child in node.children if child.weight]
    if not children:
        return []
    heaviest = max(children, key=lambda child: child.weight)
    high_weight = {
        child for child in children if child.weight >= LOW_WEIGHT * heaviest.weight
    }
    with_headline = {
        child for child in children if child.headline_importance >= threshold > 0
    }
    with_article_tag = {child for child in children if child.tag in ("article", "main")}
    candidates = [
        c
        for c in children
        if (c in high_weight) + (c in with_headline) + (c in with_article_tag) >= 2
    ]
    if not candidates:
        selected = {
            child
            for child in high_weight
            if child is heaviest or child.importance >= threshold
        }
        return [
            child for child in children if child in selected or child in with_headline
        ]
    best = max(candidates, key=lambda child: child.weight)
    same_style = [
        child
        for child in high_weight
        if (child.tag, child.names) == (best.tag, best.names)
    ]
    selected = {
        best,
        *(same_style if best.tag == "section" else ()),
        *(() if best in with_headline else with_headline),
    }
    return [child for child in children if child in selected]
