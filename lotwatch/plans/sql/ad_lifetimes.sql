WITH lives AS (
    SELECT search_url, link, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS sightings,
        min(scrape_no) AS first_no, max(scrape_no) AS last_no,
        first(price ORDER BY scrape_no) FILTER (price IS NOT NULL) AS first_price,
        last(price ORDER BY scrape_no) FILTER (price IS NOT NULL) AS last_price
    FROM ad_sightings JOIN scrape_timeline USING (scrape_id, search_url, captured_at) GROUP BY ALL
)
SELECT l.search_url, link, first_seen, last_seen, t.captured_at AS gone_at, sightings,
    last_no - first_no + 1 - sightings AS missed,
    ((epoch_us(coalesce(t.captured_at, last_seen)) - epoch_us(first_seen)) // 86400000000)::INT AS days_listed,
    first_price, last_price
FROM lives l LEFT JOIN scrape_timeline t ON t.search_url = l.search_url AND t.scrape_no = l.last_no + 1
