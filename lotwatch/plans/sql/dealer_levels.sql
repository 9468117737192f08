-- Each named dealer's lowest price per scrape and complete variant.
SELECT scrape_id, search_url, captured_at, variant, mark_model, complectation, modification, year, dealer,
    min(price) AS price
FROM variant_sightings WHERE price IS NOT NULL AND variant IS NOT NULL AND dealer <> '' GROUP BY ALL
