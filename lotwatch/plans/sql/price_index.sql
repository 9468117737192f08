WITH steps AS (
    SELECT t.scrape_id, t.search_url, t.captured_at, count(a.price / b.price) AS matched,
        coalesce(exp(avg(ln(a.price / b.price))), 1) AS step
    FROM scrape_timeline t
    JOIN ad_sightings a USING (scrape_id)
    LEFT JOIN ad_sightings b ON b.scrape_id = t.previous_id AND b.link = a.link
    GROUP BY ALL
)
SELECT *, 100 * product(step) OVER (PARTITION BY search_url ORDER BY captured_at, scrape_id) AS price_index FROM steps
