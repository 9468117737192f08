WITH kept AS (
    SELECT scrape_id, position_total, is_complete, price_with_discount, raw_modification, raw_year,
        (mark_model, complectation, modification, year) AS variant,
        count(*) FILTER (is_complete AND dealer IS NOT NULL AND in_stock = 'В наличии') OVER own AS stock,
        count(*) FILTER (is_complete AND dealer IS NOT NULL AND in_stock IN ('В пути', 'На заказ'))
            OVER own AS for_order
    FROM cleaned_offers
    WINDOW own AS (PARTITION BY scrape_id, mark_model, complectation, modification, year, dealer)
    QUALIFY row_number() OVER (own ORDER BY price_with_discount, raw_modification, raw_year, arrival_seq) = 1
), placed AS (
    SELECT scrape_id, position_total, nullif(stock, 0) AS stock, nullif(for_order, 0) AS for_order,
        CASE WHEN is_complete THEN row_number() OVER (
            PARTITION BY scrape_id, variant ORDER BY price_with_discount, raw_modification, raw_year, position_total
        ) END AS position_price
    FROM kept
)
SELECT * REPLACE (coalesce(complectation, '') AS complectation)
FROM rank_offers JOIN placed USING (scrape_id, position_total)
