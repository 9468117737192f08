SELECT scrape_id, mark_model, complectation, modification, year,
    CASE WHEN is_market THEN 'Рынок' ELSE dealer END AS dealer, is_market,
    min(price) AS min_price_with_discount, min(full_price) AS min_price_no_discount, max(full_price) AS max_price,
    count(*) FILTER (in_stock = 'В наличии') AS stock,
    count(*) FILTER (in_stock IN ('В пути', 'На заказ')) AS for_order
FROM (SELECT *, unnest([false, true]) AS is_market FROM variant_sightings WHERE variant IS NOT NULL)
GROUP BY ALL
