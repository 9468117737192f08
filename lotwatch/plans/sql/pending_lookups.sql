SELECT link, count(DISTINCT (scrape_id, arrival_seq)) AS offers, max(captured_at) AS last_seen,
    count(DISTINCT fetch_id) FILTER (page_title IS NULL) AS timeouts,
    count(DISTINCT fetch_id) FILTER (contains(page_title, '404')) AS not_found, max(fetched_at) AS last_tried
FROM incremental_enrichment JOIN scrapes USING (scrape_id) LEFT JOIN lookup_fetches USING (link)
WHERE origin = 'pending' GROUP BY link
