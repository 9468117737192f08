WITH paired AS (
    SELECT scrape_id, link, search_url, dealer, captured_at, lag(captured_at) OVER ad AS previous_at,
        lag(price) OVER ad AS old_price, price AS new_price
    FROM ad_sightings WHERE price IS NOT NULL
    WINDOW ad AS (PARTITION BY search_url, link ORDER BY captured_at, scrape_id)
)
SELECT *, new_price - old_price AS change, (new_price - old_price) / old_price AS change_share
FROM paired WHERE new_price <> old_price
