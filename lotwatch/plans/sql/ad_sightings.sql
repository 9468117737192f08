WITH topmost AS (
    SELECT * FROM cleaned_offers WHERE link IS NOT NULL
    QUALIFY position_total = min(position_total) OVER (PARTITION BY scrape_id, link)
)
SELECT scrape_id, link, row_number() OVER (PARTITION BY link ORDER BY captured_at, scrape_id) AS sighting_no,
    captured_at, source, region, mark, url AS search_url, position_total, mark_model,
    coalesce(complectation, '') AS complectation, modification, year, dealer, price, full_price, condition,
    in_stock, services, tags, photos
FROM topmost JOIN scrapes USING (scrape_id)
