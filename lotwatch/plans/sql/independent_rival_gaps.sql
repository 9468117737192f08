WITH levels AS (SELECT * FROM dealer_levels JOIN dealer_networks USING (dealer))
SELECT task_id, own.mark_model, own.complectation, own.modification, own.year, own.price AS client_price,
    first(r.dealer ORDER BY r.price, r.dealer) FILTER (r.network <> own.network) AS rival,
    min(r.price) FILTER (r.network <> own.network) AS rival_price,
    min(r.price) FILTER (r.network <> own.network) - own.price AS gap,
    first(r.network = own.network AND r.price < own.price ORDER BY r.price, r.dealer) AS led_by_sister
FROM scheduled_tasks t
JOIN levels own ON own.scrape_id = t.scrape_id AND own.dealer = t.dealer_name
JOIN levels r ON r.scrape_id = own.scrape_id AND r.variant = own.variant
GROUP BY task_id, own.mark_model, own.complectation, own.modification, own.year, own.price
