WITH readings AS (
    SELECT link, scrape_id, captured_at, min(price) AS price FROM cleaned_offers JOIN scrapes USING (scrape_id)
    WHERE link IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT *, lead(price) OVER backwards AS previous_price FROM readings
    WINDOW backwards AS (PARTITION BY link ORDER BY captured_at DESC, scrape_id DESC)
    QUALIFY row_number() OVER backwards = 1
)
SELECT *, previous_price - price AS reduction FROM newest WHERE price < previous_price
