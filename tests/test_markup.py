"""Tests for selecting HTML elements. The malformed pages are synthetic."""

import time

import pytest

from lotwatch.extraction import items
from lotwatch.extraction.markup import (
    NEXT_SIBLING,
    PARENT,
    Element,
    attribute,
    child_count,
    each,
    outer_html,
    make_page_reader,
    is_present,
    record,
    text,
)

BOX = Element("div", token="box")


def read(field, html):
    return make_page_reader(field)(html)


def test_nested_elements_with_same_tag_match_their_closing_tags():
    html = '<div class="box">a<div>b<div class="box">c</div></div>d</div>e<div class="box"></div>'
    assert read(each(BOX, take=text()), html) == ["abcd", "c", ""]
    assert read(each(BOX, BOX, take=outer_html()), html) == ['<div class="box">c</div>']


def test_token_matches_whole_class_and_fragment_matches_substring():
    html = "<p class='boxed'>1</p><DIV CLASS=box>2</DIV>"
    assert read(text(BOX), html) == "2"
    assert read(text(Element(fragment="box")), html) == "1"


def test_ignores_elements_and_text_in_scripts_comments_and_attributes():
    embedded_html = '<div class="box">x</div>'
    html = f"<p title='{embedded_html}'><script>'{embedded_html}'</script><!-- {embedded_html} --><style>a>b{{}}</style>1 < 2</p>"
    assert read(is_present(BOX), html) is False
    assert read(text(Element("p")), html) == "1 < 2"


def test_entities_are_decoded_once_and_whitespace_is_preserved():
    html = '<a href="?a=1&amp;b=&quot;2&quot;"> &amp;lt;&nbsp;&#1103; </a>'
    assert read(text(Element("a")), html) == " &lt;\u00a0я "
    assert read(attribute("href", Element("a")), html) == '?a=1&b="2"'


def test_paths_can_select_parent_and_next_sibling():
    html = "<li><b>Year</b> <!-- x --><i>2023</i><br></li><li><b>Colour</b></li><i>outside</i>"
    assert read(text(Element("b", containing="Year"), NEXT_SIBLING), html) == "2023"
    assert read(text(Element("b", containing="Colour"), NEXT_SIBLING), html) is None
    assert read(child_count(Element("b"), PARENT), html) == 3


def test_missing_container_returns_null_and_empty_container_returns_empty_list():
    spans = each(BOX, Element("span"), take=text())
    assert [
        read(spans, html) for html in (None, "<p></p>", '<div class="box"></div>')
    ] == [None, None, []]


FRAGMENTS = (
    """<span> </span> </div> <div > < " ' <!-- <script> </ &# Привод <br/>""".split()
)
