"""Schemas of the input tables and of cleaned, ranked offers."""

SCHEMAS = {
    "compare_tasks": """
        task_id bigint, job string, active string, client string, dealer_name string, mark string,
        site string, url string, region string, emails string""",
    "category_tasks": """
        task_id bigint, active string, region string, goods_type string, type_of_vehicle string,
        body_type string, url string""",
    "detail_tasks": "task_id bigint, active string, name string, links string",
    "oil_tasks": "task_id bigint, name string, url string",
    "scrapes": """
        scrape_id bigint, job string, source string, region string, mark string, url string,
        captured_at timestamp, received_at timestamp""",
    "offers_raw": """
        scrape_id bigint, arrival_seq int, mark_model string, complectation string, modification string,
        year string, dealer string, price_with_discount string, price_no_discount string, with_nds string,
        link string, condition string, in_stock string, services string, tags string, photos int""",
    "dealer_ranges": """
        range_id bigint, task_id bigint, mark_model string, complectation string, modification string,
        year string, dealer string, min_price_with_discount string, min_price_no_discount string,
        max_price string, stock string, for_order string, link string""",
    "collected": "seq bigint, link string, contact string",
    "lookup_fetches": """
        fetch_id bigint, link string, fetched_at timestamp, page_title string, has_button boolean,
        shown_contact string""",
    "list_pages": "page_id bigint, scrape_id bigint, page_no int, url string, fetched_at timestamp, html string",
    "ad_pages": "page_id bigint, scrape_id bigint, url string, fetched_at timestamp, html string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema with only simple, non-nested types."""
    return [column.split()[0] for column in schema.split(",")]


# The scraped offer attributes: every column except scrape_id and arrival_seq.
OFFER_FIELDS = tuple(column_names(SCHEMAS["offers_raw"])[2:])

RANKED_SCHEMA = """
    scrape_id bigint, mark_model string, complectation string, modification string, year int, dealer string,
    price_with_discount bigint, price_no_discount bigint, with_nds string, position_actual bigint,
    position_total bigint, link string, condition string, in_stock string, services string, tags string,
    photos int, region string"""
RANKED_COLUMNS = column_names(RANKED_SCHEMA)
