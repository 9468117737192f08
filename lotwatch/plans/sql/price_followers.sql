WITH cuts AS (
    SELECT DISTINCT scrape_id, s.search_url, variant, s.dealer, epoch_us(s.captured_at) AS micros
    FROM price_changes JOIN variant_sightings s USING (scrape_id, link)
    WHERE change < 0 AND variant IS NOT NULL AND s.dealer <> ''
), answers AS (
    SELECT l.dealer AS leader, f.dealer AS follower, l.scrape_id, variant, min(f.micros - l.micros) / 3.6e9 AS delay
    FROM cuts l JOIN cuts f USING (search_url, variant)
    WHERE l.dealer <> f.dealer AND f.micros > l.micros GROUP BY ALL
)
SELECT leader, follower, count(*) AS followed, (SELECT count(*) FROM cuts WHERE dealer = leader) AS leader_cuts,
    avg(delay) AS mean_delay_hours
FROM answers WHERE delay <= 72 GROUP BY leader, follower
