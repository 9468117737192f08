WITH ads AS (SELECT * FROM variant_sightings WHERE price IS NOT NULL AND variant IS NOT NULL)
SELECT task_id, own.link, own.price, count(*) FILTER (r.price < own.price) AS cheaper_ads,
    count(*) FILTER (r.price = own.price) AS equal_ads, max(r.price) FILTER (r.price < own.price) AS next_below,
    min(r.price) FILTER (r.price > own.price) AS next_above, first(r.link ORDER BY r.price, r.link) AS cheapest_link,
    greatest(own.price - min(r.price), 0) AS cut_to_match
FROM scheduled_tasks t
JOIN ads own ON own.scrape_id = t.scrape_id AND own.dealer = t.dealer_name
LEFT JOIN ads r ON r.scrape_id = own.scrape_id AND r.variant = own.variant AND r.dealer IS DISTINCT FROM own.dealer
GROUP BY task_id, own.link, own.price
