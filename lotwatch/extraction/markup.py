"""Locate HTML elements in saved pages, the only step that Spark's built-in functions can't express because tags nest.

A field defines a selector path and the value to extract: ``text(CARD, TITLE)`` is the text of the first
title inside the first card. ``extract`` adds fields to a DataFrame of pages. Interpreting the values is left to
Column expressions.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from lotwatch.session import limit_arrow_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Comments, scripts and styles are single tokens, so the markup and text inside them are ignored.
_TOKEN_PATTERN = re.compile(
    r"""(<(?: !--.*?(?:-->|\Z)
            | script[\s>].*?(?:</script\s*>|\Z)
            | style[\s>].*?(?:</style\s*>|\Z)
            | [a-z/!?][^<>"']*(?:(?:"[^"]*"|'[^']*')[^<>"']*)*> ))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TAG_NAME_PATTERN = re.compile(r"</?([^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT = 0
_TAG_CACHE_SIZE = 8_192
# Longer tokens, such as scripts and tags with embedded JSON, rarely repeat and can make up most of a page.
_MAX_CACHED_TAG_LENGTH = 512
_PAGES_PER_SLICE = 500

# Path steps that navigate to a parent or sibling instead of a descendant.
PARENT = "parent"
NEXT_SIBLING = "next sibling"


@dataclass(frozen=True, eq=False)
class Element:
    """An HTML element selector. ``tag`` and the class ``token`` may list alternatives, separated by spaces.

    ``fragment`` matches any substring of the class attribute, for classes whose suffix changes.
    """

    tag: str = ""
    token: str = ""
    fragment: str = ""
    attribute: tuple[str, str] | None = None
    containing: str = ""

    def accepts(self, name: str, attributes: dict[str, str]) -> bool:
        """Return whether a start tag matches this selector. The element's text is checked later."""
        classes = attributes.get("class", "")
        return (
            self.fragment in classes
            and (
                not self.attribute
                or attributes.get(self.attribute[0]) == self.attribute[1]
            )
            and (not self.tag or name in self.tag.split())
            and (
                not self.token
                or not set(self.token.split()).isdisjoint(classes.split())
            )
        )


def _decode_entities(escaped: str) -> str:
    try:
        return unescape(escaped)
    except ValueError:
        # A numeric character reference has too many digits for Python to convert.
        return escaped


def _parse_tag(
    elements: Iterable[Element], tag: str
) -> tuple[str, int, dict[str, str], list[Element]]:
    """Return a tag's name ('' for ignored tokens), depth change, attributes and matching selectors."""
    name_match = _TAG_NAME_PATTERN.match(tag)
    name = name_match[1].lower()
    if tag[1] in "!?" or name in ("script", "style"):
        return "", 0, {}, []
    if tag[1] == "/":
        return name, -1, {}, []
    attributes = {
        key.lower(): _decode_entities("".join(value))
        for key, *value in _ATTRIBUTE_PATTERN.findall(tag, name_match.end())
    }
    needs_end_tag = name not in _VOID_TAGS and not tag.endswith("/>")
    return (
        name,
        int(needs_end_tag),
        attributes,
        [element for element in elements if element.accepts(name, attributes)],
    )


class _Page:
    """A parsed page stored as flat lists. A node is the index of its start tag and spans the tags up to ``ends[node]``."""

    def __init__(self, html: str, parse_tags: Callable):
        self.pieces = ["<!>", *_TOKEN_PATTERN.split(html)]
        self.tags = tags = parse_tags(self.pieces[::2])
        texts = [
            _decode_entities(raw_text) if "&" in raw_text else raw_text
            for raw_text in self.pieces[1::2]
        ]
        self.all_text = "".join(texts)
        self.offsets = list(accumulate(map(len, texts), initial=0))
        self.ends = ends = list(range(len(tags)))
        self.parents = parents = {}
        self.matches = matches = defaultdict(list)

        open_nodes = [_ROOT]
        open_counts = defaultdict(int)
        for node, (name, depth_change, _, elements) in enumerate(tags):
            if depth_change < 0:
                # An end tag also closes any unclosed descendants; an unmatched end tag is ignored.
                initial_count = open_counts[name]
                while 0 < initial_count == open_counts[name]:
                    start = open_nodes.pop()
                    ends[start] = node
                    open_counts[tags[start][0]] -= 1
            elif name:
                parents[node] = open_nodes[-1]
                for element in elements:
                    matches[element].append(node)
                if depth_change:
                    open_nodes.append(node)
                    open_counts[name] += 1
        for start in open_nodes:
            ends[start] = len(tags)

    def text(self, node: int) -> str:
        return self.all_text[self.offsets[node] : self.offsets[self.ends[node]]]

    def children(self, node: int, after: int) -> Iterator[int]:
        return (
            child
            for child in range(after + 1, self.ends[node])
            if self.parents.get(child) == node
        )

    def find(self, node: int, element: Element) -> list[int]:
        candidates = self.matches.get(element)
        required_text = element.containing
        if not candidates or required_text not in self.all_text:
            return []
        descendants = candidates[
            bisect_right(candidates, node) : bisect_left(candidates, self.ends[node])
        ]
        return (
            [match for match in descendants if required_text in self.text(match)]
            if required_text
            else descendants
        )

    def follow(self, node: int, path: Iterable[Element | str]) -> int | None:
        for step in path:
            if isinstance(step, Element):
                matches = self.find(node, step)
                node = matches[0] if matches else None
            elif step == PARENT:
                node = self.parents[node]
            else:
                node = next(self.children(self.parents[node], self.ends[node]), None)
            if node is None:
                break
        return node


@dataclass(frozen=True)
class Field:
    """A value to extract from a page, or from each element of a list."""

    type: pa.DataType
    elements: tuple[Element, ...]
    read: Callable[[_Page, int], object]


def _field_at_path(
    path: tuple,
    value_type: pa.DataType,
    take: Callable,
    also: tuple = (),
    absent: object = None,
) -> Field:
    def read(page: _Page, start: int) -> object:
        node = page.follow(start, path)
        return absent if node is None else take(page, node)

    return Field(
        value_type, (*(step for step in path if isinstance(step, Element)), *also), read
    )


def text(*path: Element | str) -> Field:
    """Select all text inside the element, decoded and untrimmed. As with the fields below, a missing element yields null."""
    return _field_at_path(path, pa.string(), lambda page, node: page.text(node))


def attribute(name: str, *path: Element | str) -> Field:
    """Select the decoded value of one of the element's attributes."""
    return _field_at_path(
        path, pa.string(), lambda page, node: page.tags[node][2].get(name)
    )


def tag_name(*path: Element | str) -> Field:
    """Select the element's lowercase tag name."""
    return _field_at_path(path, pa.string(), lambda page, node: page.tags[node][0])


def outer_html(*path: Element | str) -> Field:
    """Select the element's raw HTML, including its own tags."""
    return _field_at_path(
        path,
        pa.string(),
        lambda page, node: "".join(page.pieces[2 * node : 2 * page.ends[node] + 1]),
    )


def child_count(*path: Element | str) -> Field:
    """Count the element's direct children."""
    return _field_at_path(
        path, pa.int32(), lambda page, node: sum(1 for _ in page.children(node, node))
    )


def is_present(*path: Element | str) -> Field:
    """Check whether the element exists."""
    return _field_at_path(path, pa.bool_(), lambda page, node: True, absent=False)


def each(*path: Element, take: Field) -> Field:
    """Select one value per match of the path's last step, in document order; null if an earlier step has no match."""

    def read_all(page: _Page, container: int) -> list:
        return [take.read(page, node) for node in page.find(container, path[-1])]

    return _field_at_path(
        path[:-1], pa.list_(take.type), read_all, also=(path[-1], *take.elements)
    )


def record(**fields: Field) -> Field:
    """Combine several fields into a struct."""
    return Field(
        pa.struct([(name, field.type) for name, field in fields.items()]),
        tuple(element for field in fields.values() for element in field.elements),
        lambda page, node: tuple([field.read(page, node) for field in fields.values()]),
    )


def make_page_reader(layout: Field) -> Callable[[str | None], object]:
    """Return a function that extracts ``layout`` from one page. Null HTML is treated as an empty page.

    Only short tags are cached across pages, so the cache's memory usage doesn't grow with page size.
    """
    parse = partial(_parse_tag, set(layout.elements))
    parse_cached = lru_cache(_TAG_CACHE_SIZE)(parse)

    def parse_tags(tags: list[str]) -> list[tuple]:
        return [
            parse_cached(tag) if len(tag) <= _MAX_CACHED_TAG_LENGTH else parse(tag)
            for tag in tags
        ]

    return lambda html: layout.read(_Page(html or "", parse_tags), _ROOT)


def extract(pages: DataFrame, **fields: Field) -> DataFrame:
    """Replace the ``html`` column with one column per field. Each page is parsed once for all fields.

    Arrow batches are limited to a few megabytes, so Python worker memory doesn't grow with partition size.
    """
    limit_arrow_batches(pages.sparkSession)
    layout = record(**fields)
    passthrough_columns = [column for column in pages.schema if column.name != "html"]
    passthrough_names = [column.name for column in passthrough_columns]

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_page = make_page_reader(layout)
        slices = (
            batch.slice(offset, _PAGES_PER_SLICE)
            for batch in batches
            for offset in range(0, len(batch), _PAGES_PER_SLICE)
        )
        for batch_slice in slices:
            values = pa.array(
                [read_page(html.as_py()) for html in batch_slice["html"]], layout.type
            )
            columns = [
                *batch_slice.select(passthrough_names).columns,
                *values.flatten(),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*passthrough_names, *fields])

    return pages.mapInArrow(
        read_batches, StructType([*passthrough_columns, *from_arrow_type(layout.type)])
    )
