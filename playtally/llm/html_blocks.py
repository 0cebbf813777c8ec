"""Parse possibly malformed HTML into text blocks, each linked to its enclosing element."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_OVERLONG_CHARREF_RE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Attribute patterns that identify hidden elements and inline adverts.
HIDDEN_RE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none|visibility\s*:\s*hidden"""
)
_ADVERT_RE = re.compile(
    r"""\sclass\s*=\s*(?:["'](?:[^"']*[\s_-])?)?(?:ads?|adsbygoogle|advert\w*|sponsored)(?!\w)"""
)
_INLINE_WRAPPERS = frozenset("a b em i ins small span strong".split())

# End-tag patterns for elements whose content is not rendered as page text.
_NON_CONTENT_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in """
        audio button canvas datalist iframe label noscript object script select style svg template
        textarea title video
    """.split()
}
# Elements that start a block of text.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_Token = tuple[str, bool, str, str]


@dataclass(eq=False)
class Element:
    tag: str
    attributes: str
    parent: Element | None


@dataclass(frozen=True)
class Block:
    text: str
    link_chars: int
    element: Element


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements, parents first, and the non-empty blocks in page order."""
    current = Element("body", "", None)
    elements, blocks = [current], []
    open_tags: Counter[str] = Counter()
    text_parts: list[str] = []
    in_link, link_chars = False, 0

    for text, is_end, tag, attributes in _strip_inline_boilerplate(_tokenize(html)):
        if text:
            text_parts.append(unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text)))
            link_chars += len(" ".join(text_parts[-1].split())) if in_link else 0
        if tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr", "body"):
            continue

        if text_parts and (block_text := " ".join("".join(text_parts).split())):
            blocks.append(Block(block_text, min(link_chars, len(block_text)), current))
        text_parts, link_chars = [], 0
        if is_end and open_tags[tag]:
            in_link = in_link and tag not in ("li", "nav", "header", "footer", "aside")
            target_depth = open_tags[tag] - 1
            while open_tags[tag] > target_depth:
                open_tags[current.tag] -= 1
                current = current.parent
        elif not is_end and tag in _BLOCK_TAGS:
            while current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                open_tags[current.tag] -= 1
                current = current.parent
            current = Element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    return elements, blocks


def _strip_inline_boilerplate(tokens: Iterator[_Token]) -> Iterator[_Token]:
    """Strip inline hidden text and adverts. An unclosed element ends at the block boundary."""
    skipped_tag, depth = "", 0
    for text, is_end, tag, attributes in tokens:
        yield "" if depth else text, is_end, tag, attributes
        if tag in _BLOCK_TAGS:
            depth = 0
        elif depth:
            depth += (tag == skipped_tag) * (-1 if is_end else 1)
        elif (
            attributes
            and tag in _INLINE_WRAPPERS
            and not (is_end or attributes.endswith("/"))
        ):
            if HIDDEN_RE.search(attributes) or _ADVERT_RE.search(attributes):
                skipped_tag, depth = tag, 1


def _tokenize(html: str) -> Iterator[_Token]:
    """Yield (preceding text, is end tag, name, attributes) per tag, then a final ``</body>``."""
    position = 1 if html.startswith("\ufeff") else 0
    unclosed_tags: set[str] = set()
    while markup := _MARKUP_RE.search(html, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        if tag in _NON_CONTENT_END_TAGS and not (
            slash or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := _NON_CONTENT_END_TAGS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    yield html[position:], True, "body", ""
