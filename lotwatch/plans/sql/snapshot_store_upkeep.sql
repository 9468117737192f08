WITH kept AS (
    SELECT scrape_id, captured_at, day FROM dated_scrapes WHERE scrape_id IN (SELECT scrape_id FROM offers_raw)
    QUALIFY day >= DATE '2024-01-22'
        OR row_number() OVER (PARTITION BY url, date_trunc('week', day) ORDER BY captured_at DESC, scrape_id DESC) = 1
)
SELECT scrape_id, position_total, captured_at, day AS snapshot_date, region,
    r.* EXCLUDE (scrape_id, position_total, region)
FROM rank_offers r JOIN kept USING (scrape_id)
