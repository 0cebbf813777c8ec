"""Extract the main text of web pages by tag-path ratios.

An article's paragraphs share one root-to-leaf tag path, and that path contains long, punctuated
text (Wu, Li, Hu and Wu, "Web news extraction via path ratios", CIKM 2013). For each page:

1. Aggregate text length and punctuation counts per path. A path segment is a tag and its class;
   a headline's ancestors are also distinguished from otherwise identical siblings.
2. Fuse the totals and their ratios per parent element into one score.
3. Smooth the scores over the path tree, so that headings, lists and short quotes inherit the
   score of the surrounding paragraphs.
4. Keep the blocks whose path scores at least a given fraction of the maximum score.

Pages are processed independently, so there is no shuffle and host skew has no effect.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playtally.llm.batches import decode_texts
from playtally.llm.html_blocks import HIDDEN_RE, Block, Element, parse

THRESHOLD = 0.5

# Sentence punctuation of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION_RE = re.compile("[.,;:!?،؛؟।、。，；：！？]")
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PARTS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion footer gdpr
    logo masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget
    """.split())
_COMMENT_KEYWORDS = frozenset("comment comments discussion replies".split())
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENT_HEADING_RE = re.compile(
    r"[\W\d]*+(?:(?:reader|user)s?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"[\W\d]*+",
    re.IGNORECASE,
)
# Class name prefixes that describe the layout around an element, as in ``has-sidebar``.
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())

# Score decay factor for each level above the element that contains the path's blocks.
_DECAY = 0.3
_MAX_LINK_DENSITY = 0.6
_HEADLINE_WEIGHT = 3
# Score multiplier for text in an <article> or <main> containing the headline, applied once for each.
_DECLARED_WEIGHT = 100


def with_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, one block per line in order.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    HTML and boilerplate-only pages produce an empty string. Paths with equal scores are kept or
    dropped together. Pages are processed independently in linear time, so duplicate, very long
    and deeply nested pages are all supported.
    """

    @arrow_udf("string")
    def extract_main_texts(html: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page, threshold) for page in decode_texts(html)), pa.string()
        )

    return pages.withColumn("text", extract_main_texts("html"))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    elements, blocks = parse(html)
    path_by_element = _aggregate_tag_paths(elements, blocks)
    paths = list(dict.fromkeys(path_by_element.values()))
    _exclude_boilerplate(paths)
    _smooth_scores(paths)
    min_score = threshold * max(path.score for path in paths)
    content_paths = {
        path for path in paths if path.score > 0 and path.score >= min_score
    }
    return "\n".join(
        block.text
        for block in blocks
        if path_by_element[block.element] in content_paths
    )


@dataclass(eq=False)
class _TagPath:
    """A root-to-leaf tag path with aggregate statistics for its text blocks."""

    tag: str
    parent: _TagPath | None
    marks: frozenset[str]
    holds_headline: bool
    is_headline: bool = False
    beside_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    elements: set[Element] = field(default_factory=set)
    declared_by: frozenset[str] = frozenset()
    in_article: bool = False
    aside: bool = False
    score: float = 0.0

    def may_be_content(self) -> bool:
        return not self.aside and (
            self.is_headline or self.link_chars <= _MAX_LINK_DENSITY * self.chars
        )

    def is_container(self) -> bool:
        """Return whether the text is directly in a layout element rather than in child paragraphs."""
        is_standalone = len(self.elements) == 1 and not self.beside_headline
        is_layout = self.tag in ("div", "section", "td") and (
            is_standalone or not self.parent.parent
        )
        return is_layout or self.tag in ("article", "main")

    def fused(self) -> float:
        """Return the fused score: non-link text length weighted by punctuation.

        Each is the geometric mean of its total and its ratio per parent element, because article
        paragraphs share a parent while comments and teasers have one each. The score is boosted
        next to a headline, and much more inside an ``article`` or ``main`` containing the headline.
        """
        if not self.elements or not self.may_be_content():
            return 0.0
        normalizer = math.sqrt(len({element.parent for element in self.elements}))
        score = (
            (self.chars - self.link_chars)
            / normalizer
            * math.log(2 + self.punctuation / normalizer)
        )
        score *= _DECLARED_WEIGHT ** len(self.declared_by)
        return score * _HEADLINE_WEIGHT if self.beside_headline else score


def _aggregate_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _TagPath]:
    headlines = _find_headlines(blocks)
    headline_by_ancestor: dict[Element, Element] = {}
    for headline in headlines:
        element = headline
        while element and element not in headline_by_ancestor:
            headline_by_ancestor[element], element = headline, element.parent

    comment_sections = (
        _find_comment_sections(elements, blocks) - headline_by_ancestor.keys()
    )
    paths: dict[tuple, _TagPath] = {}
    path_by_element: dict[Element, _TagPath] = {}
    for element in elements:
        parent = path_by_element.get(element.parent)
        name, keywords = (
            _parse_name_and_keywords(element.attributes)
            if element.attributes
            else ("", frozenset())
        )
        keywords = keywords | {"comments"} if element in comment_sections else keywords
        tag = "main" if "main" in keywords else element.tag
        path_key = (parent, tag, name, keywords, headline_by_ancestor.get(element))
        if path_key not in paths:
            paths[path_key] = _TagPath(
                tag, parent, keywords - {"main"}, element in headline_by_ancestor
            )
        path_by_element[element] = paths[path_key]
    for block in blocks:
        path = path_by_element[block.element]
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.punctuation += len(_PUNCTUATION_RE.findall(block.text))
        path.elements.add(block.element)

    headline_containers = set()
    for headline in map(path_by_element.get, headlines):
        headline.is_headline, container = True, headline.parent
        headline_containers.add(
            container.parent
            if _is_header(container) and container.parent.parent
            else container
        )
    for path in paths.values():
        path.beside_headline = (
            path.parent in headline_containers and not path.is_headline
        )
        if path.parent:
            declares_content = path.holds_headline and path.tag in ("article", "main")
            path.declared_by = path.parent.declared_by | (
                {path.tag} if declares_content else set()
            )
    return path_by_element


def _find_comment_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements whose first child is a heading such as "3 comments"."""
    headings = {
        block.element
        for block in blocks
        if block.element.tag in ("h2", "h3", "h4", "h5")
        and _COMMENT_HEADING_RE.fullmatch(block.text)
    }
    return {
        elem
        for elem, next_elem in pairwise(elements)
        if next_elem in headings and next_elem.parent is elem
    }


def _find_headlines(blocks: list[Block]) -> list[Element]:
    """Return the non-empty ``h1`` elements, falling back to the ``h2`` if there is exactly one."""
    h1s, h2s = (
        [block.element for block in blocks if block.element.tag == tag]
        for tag in ("h1", "h2")
    )
    return h1s or (h2s if len(h2s) == 1 else [])


def _parse_name_and_keywords(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's name (its class, or its id without digits) and structural keywords."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _NAME_ATTRIBUTE_RE.findall(attributes)
    }
    keywords = {"hidden"} if HIDDEN_RE.search(attributes) else set()
    if values.get("role") == "main":
        keywords.add("main")
    for name in " ".join(values.values()).split():
        tokens = [token.lower() for token in _NAME_PARTS_RE.findall(name)]
        if tokens and tokens[0] not in _LAYOUT_KEYWORDS:
            keywords.update(
                token
                for token in tokens
                if token in _BOILERPLATE_KEYWORDS or token == "header"
            )
    return values.get("class") or re.sub(r"\d+", "", values.get("id", "")), frozenset(
        keywords
    )


def _is_header(path: _TagPath) -> bool:
    return path.tag == "header" or "header" in path.marks


def _exclude_boilerplate(paths: list[_TagPath]) -> None:
    """Flag boilerplate paths, ignoring keywords on wrappers of the headline and most of the text.

    A header is kept if it is inside an article, or contains the only headline and is not at the top
    level. Nested articles are treated as comments. Comment sections can be arbitrarily long, so they
    are excluded from the text totals.
    """
    subtree_chars = dict.fromkeys(paths, 0)
    main_ancestors = set()
    for path in reversed(paths):
        subtree_chars[path] += 0 if path.is_headline else path.chars - path.link_chars
        wraps_article = path.holds_headline or path in main_ancestors
        if path.parent and (wraps_article or not path.marks & _COMMENT_KEYWORDS):
            subtree_chars[path.parent] += subtree_chars[path]
        if path.tag == "main" or path in main_ancestors:
            main_ancestors |= {path, path.parent}

    root, *descendants = paths
    has_single_headline = sum(path.is_headline for path in paths) == 1
    for path in descendants:
        path.in_article = path.parent.in_article or path.tag == "article"
        is_comment = path.tag == "article" and path.parent.in_article
        has_boilerplate_hint = (
            bool(path.marks - {"header"}) or path.tag == "form" or is_comment
        )
        has_most_text = 2 * subtree_chars[path] > subtree_chars[root]
        wraps_page = has_most_text and (path.holds_headline or path in main_ancestors)
        is_title = (
            path.holds_headline and has_single_headline and path.parent is not root
        )
        is_site_header = _is_header(path) and not (
            path.in_article or is_title or wraps_page
        )
        is_boilerplate = (
            path.tag in _BOILERPLATE_TAGS
            or is_site_header
            or (has_boilerplate_hint and not wraps_page)
        )
        path.aside = path.parent.aside or is_boilerplate


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Propagate fused scores through the tree, keeping the maximum for each path.

    A score does not decay within the parent of the path's blocks, within an enclosing ``article``,
    or across sections under the same headline. It decays with each further level towards the root.
    A headline inherits the highest score in its container's subtree.
    """
    subtree_max = dict.fromkeys(paths, 0.0)
    for path in reversed(paths):
        fused_score = path.fused()
        path.score, subtree_max[path] = max(path.score, fused_score), max(
            subtree_max[path], fused_score
        )
        if parent := path.parent:
            is_article_section = (
                path.tag == "section" and path.beside_headline and parent.parent
            )
            decay = 1 if parent.in_article or is_article_section else _DECAY
            parent.score = max(
                parent.score,
                decay * path.score,
                0 if path.is_container() else fused_score,
            )
            subtree_max[parent] = max(subtree_max[parent], subtree_max[path])
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score)

    for headline in [path for path in paths if path.is_headline and not path.aside][
        -1:
    ]:
        container = (
            headline.parent.parent if _is_header(headline.parent) else headline.parent
        )
        headline.score = max(headline.score, subtree_max[container])
    for path in paths:
        path.score *= path.may_be_content()
