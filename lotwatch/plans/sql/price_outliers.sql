WITH centred AS (
    SELECT *, median(price_with_discount) OVER variant AS median_price
    FROM cleaned_offers WHERE is_complete AND price_with_discount IS NOT NULL
    WINDOW variant AS (PARTITION BY mark_model, coalesce(complectation, ''), modification, year)
    QUALIFY count(*) OVER variant >= 20
)
SELECT scrape_id, position_total, link, price_with_discount, median_price,
    median(abs(price_with_discount - median_price)) OVER (
        PARTITION BY mark_model, coalesce(complectation, ''), modification, year
    ) AS spread,
    CASE WHEN price_with_discount < median_price THEN 'low' ELSE 'high' END AS side
FROM centred QUALIFY abs(price_with_discount - median_price) > greatest(6 * spread, median_price / 2)
