"""Parse a web page into a tree of block elements and their text runs.

Like a browser, the parser tolerates malformed HTML. It runs in time linear in the page size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories. Unlisted elements are treated as inline and do not break a text run.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address"
)
TABLE_TAGS = _name_set("table thead tbody tfoot tr td th")
CONTAINER_TAGS = TABLE_TAGS | _name_set(
    "div section article main header footer nav aside form fieldset details summary center hgroup"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_RENDERED_TAGS = _name_set("script style title textarea noscript template iframe")
BOILERPLATE_TAGS = _name_set(
    "nav footer aside form menu dialog button select svg canvas audio video"
)

# Keywords in class names, IDs and roles that commonly indicate boilerplate.
BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar"
)
# ARIA roles for notices, pop-ups and controls. These words are too ambiguous to match in class names.
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog button dialog form menubar search status tablist tooltip"
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dt": (_name_set("dt dd"), _name_set("dl")),
    "dd": (_name_set("dt dd"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("tr table")),
    "th": (_name_set("td th"), _name_set("tr table")),
    "tr": (_name_set("tr"), _name_set("table")),
}
_IMPLIED_END_MAX_DEPTH = 16
_MAX_SIBLING_POSITIONS = 12

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_PREFIX_PATTERN = re.compile(r"(has|with|no|tag|category)[-_]")
_SERIAL_NUMBER_PATTERN = re.compile(r"[0-9]{3,}|(?<=[-_])[0-9]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}+;?")


@dataclass
class Node:
    """Sibling elements that share a signature, e.g. all plain paragraphs or the second ``div``."""

    parent: int
    tag: str
    names: str = ""
    position: int = 0
    is_clutter: bool = False
    children: list[int] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A text run directly inside ``node``. ``linked`` is the number of characters within links."""

    node: int
    text: str
    linked: int


class ParsedPage:
    """A parsed HTML page.

    ``nodes`` lists the root first and parents before children. ``blocks`` are in closing order.
    """

    def __init__(self, markup: str):
        self.nodes, self.blocks = [Node(-1, "body")], []
        self._open, self._open_tags = [0], Counter()
        self._siblings = Counter()
        self._known = {}
        self._interrupted = {}
        self._run = []
        self._linked = 0
        self._link_depth = 0
        position = 0
        while tag_match := _MARKUP_PATTERN.search(markup, position):
            self._add_text(markup[position : tag_match.start()])
            position = tag_match.end()
            tag = (tag_match[2] or "").lower()
            if tag_match[1]:
                self._end(tag)
            elif tag in NON_RENDERED_TAGS and not tag_match[3].endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(markup, position).end()
            elif tag:
                self._start(tag, tag_match[3])
        self._add_text(markup[position:])
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        if text:
            self._run.append(text)
            self._linked += len(text) if self._link_depth else 0

    def _end_block(self) -> None:
        self._add_block(self._open[-1], self._run, self._linked)
        self._run, self._linked = [], 0

    def _add_block(self, node_id: int, fragments: list[str], link_chars: int) -> None:
        if fragments and (
            text := " ".join("".join(fragments).lstrip("\N{BYTE ORDER MARK}").split())
        ):
            self.blocks.append(TextBlock(node_id, text, min(link_chars, len(text))))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._end_block()
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if (
            tag in VOID_TAGS
            or tag in ("html", "body")
            or (raw_attrs.endswith("/") and not is_block)
        ):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attrs else 0
        is_boilerplate = self._is_clutter(tag, attrs)
        if is_block:
            self._end_implied_by(tag)
            for depth, suspended_run in self._interrupted.items():
                self._add_block(self._open[depth - 1], *suspended_run)
            self._interrupted.clear()
            self._end_block()
        elif is_boilerplate:
            # Suspend the run so the sentence resumes without a gap after an icon or hidden word.
            self._interrupted[len(self._open)] = self._run, self._linked
            self._run, self._linked = [], 0
        if is_block or is_boilerplate:
            self._open.append(self._node_for(tag, attrs, is_boilerplate))
            self._open_tags[tag] += 1

    def _end_implied_by(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._end("p")
        tags_to_close, boundary_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for node_id in reversed(
            self._open[-_IMPLIED_END_MAX_DEPTH:] if tags_to_close else ()
        ):
            if self.nodes[node_id].tag in tags_to_close:
                self._end(self.nodes[node_id].tag)
            if self.nodes[node_id].tag in tags_to_close | boundary_tags:
                return

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.nodes[self._open[-1]].tag in HEADING_TAGS:
            tag = self.nodes[self._open[-1]].tag
        depth = self._open_tags[tag]
        if tag == "p":
            self._end_block()
        while depth and self._open_tags[tag] == depth:
            self._close_innermost()
        if tag == "a" or len(self._open) < self._link_depth:
            self._link_depth = 0

    def _close_innermost(self) -> None:
        self._end_block()
        self._open_tags[self.nodes[self._open.pop()].tag] -= 1
        self._run, self._linked = self._interrupted.pop(len(self._open), ([], 0))

    def _is_clutter(self, tag: str, attrs: dict[str, str]) -> bool:
        """Check whether an element's tag or attributes mark it as boilerplate."""
        if tag in BOILERPLATE_TAGS:
            return True
        if tag == "header" and not (
            self._open_tags["article"] or self._open_tags["main"]
        ):
            return True
        if not attrs or self._open_tags["pre"]:
            return False
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            return True
        if not BOILERPLATE_ROLES.isdisjoint(attrs.get("role", "").lower().split()):
            return True
        # Ignore heading IDs, which are usually slugs of the heading text.
        attrs_to_check = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        )
        return any(
            part.lower() in BOILERPLATE_WORDS
            for attr in attrs_to_check
            for name in attrs.get(attr, "").split()
            if not _MODIFIER_PREFIX_PATTERN.match(name)
            for part in _NAME_PART_PATTERN.findall(name)
        )

    def _node_for(self, tag: str, attrs: dict[str, str], is_boilerplate: bool) -> int:
        """Return the index of the element's node, creating the node if needed.

        Serial numbers are stripped from class names and IDs because they vary between pages.
        Only containers are distinguished by sibling position.
        """
        names = attrs.get("class", "").split() or (
            [] if tag in PROSE_TAGS else [attrs.get("id", "")]
        )
        signature = (
            self._open[-1],
            tag,
            _SERIAL_NUMBER_PATTERN.sub("", " ".join(sorted(names))),
        )
        self._siblings[signature] += tag in CONTAINER_TAGS
        node_key = (
            *signature,
            min(self._siblings[signature], _MAX_SIBLING_POSITIONS),
            is_boilerplate,
        )
        if node_key not in self._known:
            self._known[node_key] = len(self.nodes)
            self.nodes[self._open[-1]].children.append(len(self.nodes))
            self.nodes.append(Node(*node_key))
        return self._known[node_key]
