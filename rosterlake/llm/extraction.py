"""Extract the main text of web pages using composite text density.

This follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density". An element's
density is its characters per tag, penalized by its proportion of links. The element with the
highest sum of child densities is the core content node. The minimum density on the path from the
body to the core is the threshold that other subtrees must reach.

Density alone cannot distinguish a long advert or comment from a paragraph, so elements that the
page labels as boilerplate count as link text and are excluded from the output. The same applies to
comment sections after the article, detected by their heading or by a series of timestamped entries.
"""

import math
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.batches import decode_utf8, with_arrow_columns
from rosterlake.llm.columns import encode_utf8

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "script style title template noscript iframe svg canvas object audio video".split()
)
_CONTAINER_TAGS = set("body main article section div center form td".split())
_ARTICLE_TAGS = {"article", "main"}
_ENTRY_TAGS = {"article", "div", "li"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = set("ul ol dl table".split())
_OTHER_BLOCK_TAGS = (
    """address aside blockquote br caption dd details dialog dt fieldset figcaption
    figure footer header hgroup hr li menu nav p pre summary th tr""".split()
)
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_HEADING_TAGS, *_LIST_TAGS, *_OTHER_BLOCK_TAGS}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "nav menu header footer aside form dialog button select textarea".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary
    related share social cookie cookies consent notice alert popup modal dialog newsletter subscribe
    comment comments replies""".split()
)
_COMMENT_HEADING = re.compile(
    r"(\d+ |no |one |readers?'? |user )?comments?( \(\d+\))?:?|leave a (comment|reply)"
    r"|(\d+|one) (comments?|repl(y|ies)|responses?|thoughts?)( (on|to) [\"“].*)?",
    re.IGNORECASE,
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# A distant subtree needs this fraction of the core's density sum, unless it has the same style.
_MIN_CORE_RATIO = 0.2
_MENU_LINK_RATIO = 0.8

# A discussion starting within this many characters of the title is main content, as in a forum.
_MIN_ARTICLE_CHARS = 200
_MIN_ENTRIES = 2
_ENTRY_RATIO = 0.8


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, one line per block.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup of
    any length or depth is repaired on a best-effort basis. Null, empty and boilerplate-only pages
    produce an empty string. If subtrees tie on density, the first becomes the core. Rows are
    processed independently, so duplicates and empty tables pass through. An existing ``text``
    column is replaced.
    """

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [[extract_main_text(html) for html in decode_utf8(pages)]]

    return with_arrow_columns(pages, extract_batch, "text string", encode_utf8("html"))


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = _DomTree(html).nodes
    _mark_boilerplate(nodes)
    _mark_comment_sections(nodes)
    _compute_densities(nodes)
    body = nodes[0]
    path = [body.core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    return _render_text(body, _select_content_nodes(path, threshold), threshold)


class _Node:
    """A DOM element. After aggregation, its counts cover its entire subtree."""

    chars = own_chars = link_chars = link_tags = entries = entry_chars = 0
    tags = 1
    density = density_sum = 0.0
    core = None

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "_Node | None"
    ):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.style = tag if tag == "section" else attributes.get("class")
        self.in_link = "href" in attributes or bool(parent and parent.in_link)
        self.in_article = tag in _ARTICLE_TAGS or bool(parent and parent.in_article)
        self.in_heading = tag in _HEADING_TAGS or bool(parent and parent.in_heading)
        self.has_landmark = tag in ("main", "h1")
        self.has_time = tag == "time"
        self.has_title = tag == "h1"
        self.has_paragraph = tag == "p"
        self.unseen = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(parent and parent.unseen)
            or bool(attributes and _HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        labels = {tag} & _BOILERPLATE_TAGS
        for name in attributes.keys() & {"class", "id", "role"}:
            words = _LABEL_WORD.findall(attributes[name] or "")
            labels |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
        self.clutter = bool(labels - {"header"} if self.in_article else labels)


class _DomTree(HTMLParser):
    """HTML parser that collects visible elements in document order under a single body node."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [_Node("body", {}, None)]
        self._open, self._open_blocks = self.nodes[:], self.nodes[:]
        self._open_tags = Counter()
        self.feed(html.removeprefix("\ufeff"))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if (
            tag in _BLOCK_TAGS
            and tag != "br"
            and self._open[-1].tag not in _INVISIBLE_TAGS
        ):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        node = _Node(tag, dict(attrs), self._open[-1])
        if not node.unseen:
            node.parent.content.append(node)
            self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self._open.append(node)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(node)

    def handle_endtag(self, tag):
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            node = self._open.pop()
            self._open_tags[node.tag] -= 1
            if node.tag in _BLOCK_TAGS:
                self._open_blocks.pop()

    def handle_data(self, data):
        self._open[-1].content.append(data)
        self._open[-1].own_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


def _mark_boilerplate(nodes: list[_Node]) -> None:
    """Aggregate subtree statistics and propagate boilerplate flags to descendants.

    A node's own flag is ignored if it contains a landmark (``h1`` or ``main``) and either is an
    article or wraps most of the page.
    """
    for node in reversed(nodes):
        node.chars += node.own_chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.has_landmark |= node.has_landmark
            node.parent.has_time |= node.has_time
    for node in nodes[1:]:
        wraps_page = node.tag in _CONTAINER_TAGS and 2 * node.chars > nodes[0].chars
        has_main_content = node.has_landmark and (
            wraps_page or node.tag in _ARTICLE_TAGS
        )
        node.clutter = node.parent.clutter or (node.clutter and not has_main_content)


def _mark_comment_sections(nodes: list[_Node]) -> None:
    """Mark unlabelled comment sections after the article as boilerplate.

    Timestamped entries inside the titled article are kept, as in a live blog. A section with a
    comment heading is also kept if other sections follow it.
    """
    candidates = []
    article_nodes = set()
    article_chars = 0
    has_title = False
    for node in (node for node in nodes if not node.clutter):
        if node.parent in article_nodes or (
            node.tag == "article" and node.has_landmark
        ):
            article_nodes.add(node)
        if article_chars >= _MIN_ARTICLE_CHARS and not node.has_landmark:
            candidates.append(node)
        has_title |= node.tag == "h1"
        article_chars += node.own_chars if has_title and not node.in_link else 0

    comment_headings = set()
    later_heading_tags = set()
    for node in reversed(candidates):
        if (
            node.in_heading
            and not node.parent.in_heading
            and node.tag not in later_heading_tags
        ):
            if _COMMENT_HEADING.fullmatch(_render_text(node, {node}, 0)):
                comment_headings.add(node)
            else:
                later_heading_tags.add(node.tag)
        if (
            node.entries >= _MIN_ENTRIES
            and node.entry_chars >= _ENTRY_RATIO * node.chars
        ):
            node.clutter = True
        elif node.has_time and node not in article_nodes and node.tag in _ENTRY_TAGS:
            node.parent.entries += 1
            node.parent.entry_chars += node.chars

    comment_containers = set()
    for node in candidates:
        if node in comment_headings:
            comment_containers.add(node.parent)
        node.clutter |= node.parent.clutter or node.parent in comment_containers


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density, density sum and core (the subtree's container with the highest sum)."""
    link_char_counts = [
        node.own_chars if node.in_link or node.clutter else 0 for node in nodes
    ]
    page_link_ratio = sum(link_char_counts) / max(nodes[0].chars, 1)
    for node, own_link_chars in zip(reversed(nodes), reversed(link_char_counts)):
        node.link_chars += own_link_chars
        node.link_tags += node.tag == "a" or node.clutter
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, page_link_ratio
        )
        if node.tag in _CONTAINER_TAGS and not node.clutter:
            node.density_sum += composite_density(
                node.own_chars, 1, own_link_chars, 0, page_link_ratio
            )
            if not node.core or node.density_sum >= node.core.density_sum:
                node.core = node
        if parent := node.parent:
            parent.tags += node.tags
            parent.link_tags += node.link_tags
            parent.link_chars += node.link_chars
            parent.density_sum += node.density
            if not node.clutter:
                parent.has_title |= node.has_title
                parent.has_paragraph |= node.has_paragraph
            if node.core and (
                not parent.core or node.core.density_sum >= parent.core.density_sum
            ):
                parent.core = node.core


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized by the proportion of link characters and link tags."""
    if chars == link_chars:
        return 0.0
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / (chars - link_chars) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / clamped_link_chars * tags / max(link_tags, 1), base)
    )


def _select_content_nodes(path: list[_Node], threshold: float) -> set[_Node]:
    """Select the content subtrees, given the path from the core up to the body.

    If an ``article`` or ``main`` element encloses the core or is its only landmark child, only that
    element is selected.
    """
    core, body = path[0], path[-1]
    landmark_children = [
        child
        for child in _child_elements(core)
        if child.has_landmark and not child.clutter
    ]
    for node in [*landmark_children, *path] if len(landmark_children) == 1 else path:
        if node.tag in _ARTICLE_TAGS:
            return {node}

    selected = {core, *(child for child in _child_elements(body) if child.tag == "h1")}
    for sibling in (
        child
        for node in path[1:-1]
        for child in _child_elements(node)
        if not child.core
    ):
        if sibling.tag in _HEADING_TAGS or sibling.density >= threshold:
            selected.add(sibling)
    selected.update(_find_adjacent_content(path, threshold))
    stack = [body]
    while stack:
        node = stack.pop()
        if node.core and node.density >= threshold:
            is_large = node.core.density_sum >= _MIN_CORE_RATIO * core.density_sum
            if is_large or (core.style and node.core.style == core.style):
                selected.add(node.core)
            stack += _child_elements(node)
    return selected


def _find_adjacent_content(path: list[_Node], threshold: float) -> list[_Node]:
    """Find title, lead and closing sections in separate containers, regardless of their size.

    These are siblings of the core or of its otherwise empty wrappers, or lie within the common
    ancestor of the core and the title. A dense child of the body must also contain a paragraph,
    because bare text at that level is the page's small print.
    """
    core, body = path[0], path[-1]
    adjacent_nodes = []
    for child, parent in pairwise(path):
        lacks_title = body.has_title and not child.has_title
        if child.chars > core.chars and not lacks_title:
            break
        for node in _child_elements(parent):
            is_dense = node.density >= threshold and (
                parent is not body or node.has_paragraph
            )
            if node is not child and (is_dense or (lacks_title and node.has_title)):
                adjacent_nodes.append(node)
    return adjacent_nodes


def _child_elements(node: _Node) -> list[_Node]:
    return [child for child in node.content if not isinstance(child, str)]


def _render_text(root: _Node, selected: set[_Node], threshold: float) -> str:
    """Render the selected subtrees, skipping boilerplate and link lists at or below the threshold."""
    blocks: list[list[str]] = [[]]
    stack: list[tuple[_Node | str | None, bool]] = [(root, False)]
    while stack:
        item, is_selected = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            if is_selected:
                blocks[-1].append(item)
        else:
            boundary = [(None, False)] if item.tag in _BLOCK_TAGS else []
            is_menu = is_selected and item.density <= threshold and _is_link_list(item)
            content = [] if item.clutter or is_menu else reversed(item.content)
            is_selected = is_selected or item in selected
            stack += [
                *boundary,
                *((child, is_selected) for child in content),
                *boundary,
            ]
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _is_link_list(node: _Node) -> bool:
    is_group = node.tag in _LIST_TAGS or node.tag in ("div", "section")
    return (
        is_group
        and node.link_chars > _MENU_LINK_RATIO * node.chars
        and not node.has_landmark
    )
