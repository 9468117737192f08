"""Tests for peak memory usage in Python workers. The large pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from lotwatch.cli import discover_jobs
from lotwatch.extraction import cards, items
from lotwatch.extraction.markup import (
    Element,
    attribute,
    extract,
    make_page_reader,
    text,
)
from tests.support import collect_sorted_values

MEMORY_LIMIT_BYTES = 5_000_000


def measure_max_batch_bytes(session):
    """Return the size in bytes of the largest Arrow batch sent to Python from a 20 MB partition."""
    pages_df = session.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 500000) AS html"
    )
    sizes_df = pages_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    return max(collect_sorted_values(sizes_df, "n"))


def test_extracts_all_pages_in_small_batches(spark):
    session = spark.newSession()
    pages_df = session.range(1_234, numPartitions=1).selectExpr(
        "id", "concat('<p>', id) AS html"
    )
    assert collect_sorted_values(extract(pages_df, words=text()), "id", "words") == [
        (n, str(n)) for n in range(1_234)
    ]
    assert measure_max_batch_bytes(session) < MEMORY_LIMIT_BYTES


def assert_large_pages_are_released(layout, page_template, get_page_number):
    """Assert that peak memory stays under the limit while parsing pages with 10 MB of ``filler`` in total.

    ``get_page_number`` extracts each page's number ``n`` from the parsed result.
    """
    read_page = make_page_reader(layout)
    tracemalloc.start()
    try:
        for n in range(200):
            assert get_page_number(
                read_page(page_template.format(filler=f"{n:050000}", n=n))
            ) == str(n)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < MEMORY_LIMIT_BYTES


@pytest.mark.parametrize(
    "token", ["<script>{filler}</script>", "<style>{filler}</style>", "<!--{filler}-->"]
)
def test_parsing_totals_does_not_retain_scripts_from_earlier_pages(token):
    assert_large_pages_are_released(
        text(cards.TOTAL), token + '<b class="ButtonWithLoader__content">{n}</b>', str
    )


def test_long_tag_is_parsed_without_truncation():
    read_page = make_page_reader(attribute("data-bem", Element(token="sale")))
    assert (
        read_page(f'<div class="sale" data-bem="{"&quot;x" * 50_000}"></div>')
        == '"x' * 50_000
    )


def test_parsing_cards_does_not_retain_inline_images_from_earlier_pages():
    card = '<div class="ListingItem"><img src="data:,{filler}"><a class="ListingItemTitle__link">{n}</a></div>'
    page_template = f'<div class="ListingCars_outputType_list">{card}</div>'
    title_index = cards.CARDS.type.value_type.get_field_index("title")
    assert_large_pages_are_released(
        cards.CARDS, page_template, lambda parsed: parsed[0][title_index]
    )


def test_parsing_items_does_not_retain_descriptions_from_earlier_pages():
    item = '<div data-marker="item"><meta itemprop="description" content="{filler}"><h3 itemprop="name">{n}</h3></div>'
    page_template = f'<div class="items-items">{item}</div>'
    title_index = items.VEHICLE_ITEMS.type.value_type.get_field_index("title")
    assert_large_pages_are_released(
        items.VEHICLE_ITEMS, page_template, lambda parsed: parsed[0][title_index]
    )
