"""Filter and deduplicate pages before parsing their HTML.

A page may be fetched more than once. The latest version has the highest ``page_id``, regardless of content. It is
selected using only the key columns, and the HTML is then joined on that unique ID, which avoids join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.extraction.markup import Field, extract
from lotwatch.operators.joins import null_safe_join, prefilter_by_keys


def _read_current_pages(
    pages: DataFrame, page_key: str, scrapes: DataFrame | None, fields: dict[str, Field]
) -> DataFrame:
    if scrapes is not None:
        pages = prefilter_by_keys(pages, scrapes, ["scrape_id"])
    latest_ids = pages.groupBy("scrape_id", page_key).agg(
        F.max("page_id").alias("page_id")
    )
    if scrapes is not None:
        latest_ids = null_safe_join(
            latest_ids, scrapes.select("scrape_id"), ["scrape_id"], "left_semi"
        )
    latest_pages = pages.join(latest_ids.select("page_id"), "page_id", "left_semi")
    # A no-op after a shuffle join; after a broadcast join it parallelizes the parsing of a few dense files.
    repartitioned = latest_pages.repartition("page_id")
    return extract(
        repartitioned.withColumn("has_html", F.col("html").isNotNull()), **fields
    )


def read_list_pages(
    list_pages: DataFrame, scrapes: DataFrame | None, **fields: Field
) -> DataFrame:
    """Read fields from the latest version of each list page, restricted to ``scrapes`` if given."""
    return _read_current_pages(list_pages, "page_no", scrapes, fields)


def read_first_pages(
    list_pages: DataFrame, scrapes: DataFrame | None, **fields: Field
) -> DataFrame:
    """Read fields from the latest version of each scrape's first list page."""
    return read_list_pages(list_pages.filter(F.col("page_no") == 1), scrapes, **fields)


def read_ad_pages(
    ad_pages: DataFrame, scrapes: DataFrame | None, **fields: Field
) -> DataFrame:
    """Read fields from the latest version of each ad page, restricted to ``scrapes`` if given."""
    return _read_current_pages(ad_pages, "url", scrapes, fields)


def with_search_metadata(pages: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Add the ``job``, ``source`` and ``search_url`` of each page's scrape."""
    return null_safe_join(
        pages,
        scrapes.select("scrape_id", "job", "source", F.col("url").alias("search_url")),
        ["scrape_id"],
    )
