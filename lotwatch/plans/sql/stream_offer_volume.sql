WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(captured_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM cleaned_offers JOIN scrapes USING (scrape_id)
)
SELECT window_start, source, region, count(*) AS offers, count(*) - count(link) AS failed,
    count(*) FILTER (coalesce(discount_digits, '') = '') AS unpriced
FROM windowed GROUP BY ALL
