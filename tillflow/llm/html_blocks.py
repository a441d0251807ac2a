"""Parse a web page into a sequence of text blocks, each with its enclosing elements."""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Splitting yields text, then four capture groups per match: the name of a non-rendered element, and a tag's
# closing slash, name and attributes. Unterminated markup extends to the end of the input, as in a browser.
_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) (?:[^<]++|<(?!/\1[\s/>]))*+
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" don't describe the element itself.
_MODIFIER_RE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_RE = re.compile(
    r"""\shidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)

# Tags grouped by their role in text layout.
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption legend summary option".split()
)
_GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main aside nav header footer form fieldset dialog details menu center td th select".split()
)
_BLOCK_LEVEL_TAGS = (
    _PARAGRAPH_TAGS | _GROUP_TAGS | _CONTAINER_TAGS | {"br", "hr", "button"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Paths are truncated to this many innermost tokens, which bounds the work on very deeply nested pages.
_MAX_PATH_TOKENS = 128


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` holds its own and its ancestors' tags and dot-prefixed class, id and role tokens."""

    tag: str
    path: tuple[str, ...]
    depth: int
    # The nearest block-level ancestor and the nearest container ancestor, respectively.
    enclosing: Element | None
    outer: Element | None

    @property
    def block(self) -> Element:
        return self if self.tag in _BLOCK_LEVEL_TAGS else self.enclosing

    @property
    def container(self) -> Element:
        return self if self.tag in _CONTAINER_TAGS else self.outer


@dataclass(slots=True)
class Block:
    """The text between two block-level tags. ``element`` is the parent of its longest text node."""

    text: str
    element: Element
    link_share: float


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with entities decoded and whitespace collapsed.

    Missing and unmatched end tags are tolerated. A ``<br>`` ends a block.
    """
    stack = [Element("div", (), 0, None, None)]
    open_tags: Counter[str] = Counter()
    blocks: list[Block] = []
    text_nodes: list[tuple[str, Element]] = []

    def flush_block() -> None:
        if text := " ".join(
            "".join([node_text for node_text, _ in text_nodes]).split()
        ):
            link_chars = sum(
                [
                    len(node_text)
                    for node_text, element in text_nodes
                    if "a" in element.path
                ]
            )
            _, element = (
                text_nodes[0]
                if len(text_nodes) == 1
                else max(text_nodes, key=lambda node: len(node[0].strip()))
            )
            blocks.append(Block(text, element, min(link_chars / len(text), 1.0)))
        text_nodes.clear()

    def close_element(tag: str) -> None:
        while True:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    parts = iter(_MARKUP_RE.split(html) + [None] * 4)
    for text, _, slash, tag, attributes in zip(*[parts] * 5):
        if text:
            text_nodes.append((unescape(text), stack[-1]))
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        is_block = tag in _BLOCK_LEVEL_TAGS
        if is_block and text_nodes:
            flush_block()
        if slash:
            if open_tags[tag]:
                close_element(tag)
            continue
        if is_block and tag != "br":
            while (
                enclosing_tag := stack[-1].block.tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element(enclosing_tag)
        if tag not in _VOID_TAGS:
            parent = stack[-1]
            path = parent.path + tuple(
                [
                    token
                    for token in _extract_element_tokens(tag, attributes)
                    if token not in parent.path
                ]
            )
            stack.append(
                Element(
                    tag,
                    path[-_MAX_PATH_TOKENS:],
                    parent.depth + is_block,
                    parent.block,
                    parent.container,
                )
            )
            open_tags[tag] += 1
    flush_block()
    return blocks


@functools.lru_cache(maxsize=1024)
def _extract_element_tokens(tag: str, attributes: str) -> tuple[str, ...]:
    tokens = _NAME_PART_RE.findall(
        _MODIFIER_RE.sub("", " ".join(_NAMING_ATTRIBUTE_RE.findall(attributes)))
    )
    if _HIDDEN_RE.search(attributes):
        tokens.append("hidden")
    return tuple(dict.fromkeys([tag, *(f".{token.lower()}" for token in tokens)]))
