"""Segmentation of HTML pages into text blocks annotated with their layout position. No blocks are filtered here."""

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa

from lotwatch.llm.html_layout import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    assign_block_zones,
    classify_element,
)

BLOCK_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("link_chars", pa.int32()),
        ("n_words", pa.int32()),
        ("n_stop_words", pa.int32()),
        ("heading", pa.bool_()),
        ("parent", pa.int32()),
        ("zone", pa.string()),
        ("doubtful", pa.bool_()),
        ("headline", pa.bool_()),
    ]
)

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = HEADING_TAGS.union(BOILERPLATE_TAGS) | frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure hr li main ol p
    pre section summary table td th tr ul""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.box = root.parent = root
        self.elements = [root]
        self.current = root
        self.open_tags = Counter()
        self.blocks: list[Block] = []
        self.block, self.after_break = None, False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
            self.block, self.after_break = (
                None if self.after_break else self.block
            ), True
        if tag in BLOCK_TAGS:
            while (
                self.current.unseen == self.current.box.unseen
                and tag in IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ())
            ):
                self.handle_endtag(self.current.box.tag)
            self.block = self.block if self.current.unseen else None
        if tag not in VOID_TAGS:
            self._open(tag, {} if tag in ("html", "body") else dict(attrs))

    def _open(self, tag: str, attributes: dict) -> None:
        parent = self.current
        element = Element(tag, len(self.elements), parent, parent.box, parent.article)
        element.unseen, element.named_article = (
            parent.unseen or tag in SKIPPED_TAGS,
            parent.named_article,
        )
        element.link = parent.link or (tag == "a" and "href" in attributes)
        if "hidden" in attributes or INVISIBLE_STYLE.search(
            attributes.get("style") or ""
        ):
            element.unseen = True
        if tag in BLOCK_TAGS:
            element.box = element
            classify_element(element, attributes)
        self.elements.append(element)
        self.current = element
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            if self.current.box is self.current and not self.current.unseen:
                self.block = None
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_data(self, data):
        n_chars = len(data.strip())
        if self.current.unseen or not (n_chars or self.block):
            return
        if not self.block:
            self.block = Block(self.current.box)
            self.blocks.append(self.block)
        self.block.pieces.append(data)
        self.block.chars += n_chars
        self.block.link_chars += n_chars * self.current.link
        self.after_break = self.after_break and not n_chars

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...]>`` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i, report)


def extract_blocks(html: str, stop_words: frozenset[str]) -> list[tuple]:
    """Return a page's visible blocks in order as ``BLOCK_TYPE`` tuples. Two consecutive ``<br>`` tags end a block."""
    segmenter = _Segmenter()
    segmenter.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    segmenter.close()
    rows = []
    for block, zone_fields in zip(
        segmenter.blocks, assign_block_zones(segmenter.elements, segmenter.blocks)
    ):
        element = block.element
        text = " ".join("".join(block.pieces).split())
        words = text.lower().split(" ")
        counts = block.link_chars, len(words), sum(map(stop_words.__contains__, words))
        rows.append(
            (
                text,
                *counts,
                element.tag in HEADING_TAGS,
                element.parent.box.number,
                *zone_fields,
            )
        )
    return rows
