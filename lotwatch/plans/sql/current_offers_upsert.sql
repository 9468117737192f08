SELECT link, scrape_id, mark_model, dealer, price, in_stock, min(captured_at) OVER ad AS first_seen,
    captured_at AS last_seen, sighting_no AS sightings, min(price) OVER ad AS lowest_price
FROM ad_sightings WINDOW ad AS (PARTITION BY link) QUALIFY sighting_no = count(*) OVER ad
