WITH seen AS (
    SELECT DISTINCT link, scrape_id, captured_at FROM offers_raw JOIN scrapes USING (scrape_id) WHERE link IS NOT NULL
), pauses AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY link ORDER BY captured_at) AS pause
    FROM seen
), spells AS (
    SELECT *, count(*) FILTER (pause > 192 * 3.6e9) OVER (PARTITION BY link ORDER BY captured_at) AS spell FROM pauses
)
SELECT link, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS observations
FROM spells GROUP BY link, spell
