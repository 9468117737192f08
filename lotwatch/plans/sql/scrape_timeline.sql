-- The scrapes with sightings, numbered within their search.
SELECT *, row_number() OVER in_time AS scrape_no, lag(scrape_id) OVER in_time AS previous_id
FROM (SELECT DISTINCT scrape_id, search_url, captured_at, day FROM variant_sightings)
WINDOW in_time AS (PARTITION BY search_url ORDER BY captured_at, scrape_id)
