"""Classify a page's text blocks as article content or boilerplate based on its HTML markup.

The article container is selected first. Boilerplate keywords on it or its ancestors are then ignored, so a wrapper
such as ``<div class="sidebar-layout">`` can't cause the article to be dropped, however long the comments are.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

# Block zones: inside the marked article, boilerplate, or on a page with no marked article.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"
# Boilerplate levels, weakest first: no signal, a possibly coincidental keyword, a header (which may contain the
# headline), a name or tag that wrappers also use, and a strong signal.
CLEAR, DOUBTFUL, HEADER, NAMED, FIRM = range(5)
# Minimum number of non-link characters in an article's lead paragraph.
LEAD_CHARS = 60

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = {
    "header": HEADER,
    "form": NAMED,
    **dict.fromkeys("aside dialog footer menu nav".split(), FIRM),
}
# Common class, id and role keywords for comments, other boilerplate and articles.
COMMENT_NAMES = frozenset("comment comments disqus replies reply".split())
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Qualifiers describe what an element has or is about; layout words only describe its shape or position.
QUALIFIERS = frozenset(
    "category closed disabled enabled has no tag topic with without".split()
)
LAYOUT_WORDS = ARTICLE_NAMES | frozenset(
    """area articles bar block bottom box buttons container form global left links list page panel posts primary right
    secondary section site slot stories thread top unit wrap wrapper""".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element, numbered in document order.

    ``box`` is the nearest block element and ``article`` the nearest ``<article>``. For each boilerplate level,
    ``marked_at`` holds the number of the nearest enclosing element at or above that level, or 0 if there is none.
    """

    tag: str
    number: int = 0
    parent: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    unseen: bool = False
    link: bool = False
    named_article: bool = False
    mark: int = CLEAR
    marked_at: tuple[int, ...] = (0,) * (FIRM + 1)


@dataclass(eq=False)
class Block:
    """A run of visible text and its link character count."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    chars: int = 0

    @property
    def prose(self) -> int:
        """Number of non-link characters, or 0 for a heading."""
        return 0 if self.element.tag in HEADING_TAGS else self.chars - self.link_chars

    def is_clear(self, level: int = HEADER, inside: Element | None = None) -> bool:
        """Return whether no enclosing element is marked at ``level`` or above, within ``inside`` or the whole page."""
        return self.element.marked_at[level] <= (inside.number if inside else 0)


def _boilerplate_level(words: set[str]) -> int:
    matches = BOILERPLATE_NAMES & words
    if not matches or QUALIFIERS & words:
        return CLEAR
    return (
        FIRM if matches & COMMENT_NAMES else HEADER if matches == {"header"} else NAMED
    )


def classify_element(element: Element, attributes: Mapping[str, str | None]) -> None:
    """Set a block element's boilerplate level and article fields from its tag and attributes.

    An id such as "related-work" is only a weak signal, since it may just be the slug of a heading.
    """
    element.mark = BOILERPLATE_TAGS.get(element.tag, CLEAR)
    element.named_article |= element.tag == "main"
    element.article = element if element.tag == "article" else element.article
    for key in ("class", "id", "role", "itemprop"):
        for name in (attributes.get(key) or "").split():
            words = {word.lower() for word in NAME_WORD.findall(name)}
            is_ambiguous = key == "id" and (
                element.tag in HEADING_TAGS or words - BOILERPLATE_NAMES - LAYOUT_WORDS
            )
            element.mark = max(
                element.mark,
                min(_boilerplate_level(words), DOUBTFUL if is_ambiguous else FIRM),
            )
            element.named_article |= bool(ARTICLE_NAMES & words)


def _propagate_marks(elements: Sequence[Element]) -> None:
    for element in elements[1:]:
        parent_marks = element.parent.marked_at
        own_marks = (element.number,) * (element.mark + 1) if element.mark else ()
        element.marked_at = own_marks + parent_marks[len(own_marks) :]


def _find_main_article(blocks: Sequence[Block]) -> Element | None:
    """Return the page's main ``<article>``, if any. Others are comments or teasers, which follow the main text."""
    indices = defaultdict(list)
    for index, block in enumerate(blocks):
        indices[block.element.article].append(index)
    standalone = [block.is_clear() and not block.element.article for block in blocks]
    prose_before = list(
        accumulate(
            (block.prose * include for block, include in zip(blocks, standalone)),
            initial=0,
        )
    )
    h1_indices = [
        index
        for index in indices.pop(None, ())
        if standalone[index] and blocks[index].element.tag == "h1"
    ]

    scores = {}
    for article, (first, *rest) in indices.items():
        article_blocks = [blocks[index] for index in (first, *rest)]
        prose = sum(
            block.prose for block in article_blocks if block.is_clear(inside=article)
        )
        has_h1 = any(block.element.tag == "h1" for block in article_blocks)
        is_boilerplate = article.marked_at[FIRM] > 0
        is_wrapped = article.parent.marked_at[HEADER] > 0
        outside_prose = prose_before[-1 if is_wrapped or not prose else first]
        if has_h1:
            skip = outside_prose > prose and (
                is_boilerplate
                or not prose
                or bool(h1_indices and h1_indices[0] < first)
            )
        else:
            skip = (
                outside_prose > prose
                or is_boilerplate
                or bool(h1_indices and h1_indices[-1] > first)
            )
        if not skip:
            has_title = any(
                block.element.tag in HEADING_TAGS and not block.link_chars
                for block in article_blocks
            )
            priority = (
                prose > 0,
                not is_boilerplate,
                has_h1,
                not is_wrapped,
                not article.parent.article,
                has_title,
            )
            scores[article] = *priority, prose
    return max(scores, key=scores.get, default=None)


def _assign_zones_by_article(
    article: Element, blocks: Sequence[Block]
) -> tuple[list[str], Block | None]:
    content = [
        block
        for block in blocks
        if block.element.article is article and block.is_clear(NAMED, article)
    ]
    lead = next(
        (
            block
            for block in content
            if block.element.tag in HEADING_TAGS or block.prose >= LEAD_CHARS
        ),
        None,
    )
    headline = next((block for block in content if block.element.tag == "h1"), lead)
    headline = headline if headline and headline.element.tag in HEADING_TAGS else None
    article_blocks = {
        headline,
        *(block for block in content if block.is_clear(inside=article)),
    }
    return [
        ARTICLE if block in article_blocks else FURNITURE for block in blocks
    ], headline


def _common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.number > right.number else (left, right.parent)
        )
    return left


def _find_headline_section(blocks: Sequence[Block]) -> Element | None:
    """Find the element enclosing the headline and lead paragraph. Fall back to h2 if all prose is in boilerplate."""
    has_unmarked_prose = any(
        block.prose >= LEAD_CHARS and block.is_clear() for block in blocks
    )
    for tag in ("h1",) if has_unmarked_prose else ("h1", "h2"):
        heading = None
        for block in (block for block in blocks if block.is_clear(FIRM)):
            if block.element.tag == tag:
                heading = block.element
            elif heading and block.prose >= LEAD_CHARS:
                section = _common_ancestor(heading, block.element)
                if block.is_clear(inside=section):
                    return section
    return None


def _assign_zones_by_name(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[list[str], Block | None]:
    """Treat elements with article-like names as the article if they cover the headline or a third of the prose."""
    main = next((element for element in elements if element.tag == "main"), None)
    for container in (main, _find_headline_section(blocks)):
        while container and container.number:
            container.mark, container = CLEAR, container.parent
    _propagate_marks(elements)

    headline = next(
        (block for block in blocks if block.is_clear() and block.element.tag == "h1"),
        None,
    )
    is_teaser = [
        bool(headline and block.element.article not in (None, headline.element.article))
        for block in blocks
    ]
    content = {
        block
        for block, teaser in zip(blocks, is_teaser)
        if block.is_clear() and not teaser
    }
    named = {block for block in content if block.element.named_article}
    enough_prose = 3 * sum(block.prose for block in named) > sum(
        block.prose for block in content
    )
    selected, zone = (
        (named, ARTICLE)
        if enough_prose or (headline in named and len(named) > 1)
        else (content, UNMARKED)
    )
    return [zone if block in selected else FURNITURE for block in blocks], headline


def assign_block_zones(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[tuple[str, bool, bool]]:
    """Return each block's zone, whether it is inside possible boilerplate, and whether it is the headline."""
    _propagate_marks(elements)
    article = _find_main_article(blocks)
    zones, headline = (
        _assign_zones_by_article(article, blocks)
        if article
        else _assign_zones_by_name(elements, blocks)
    )
    return [
        (zone, not block.is_clear(DOUBTFUL, article), block is headline)
        for block, zone in zip(blocks, zones)
    ]
