WITH starts AS (
    SELECT *, count(*) OVER (PARTITION BY link) AS total FROM ad_sightings
    WINDOW ad AS (PARTITION BY link ORDER BY sighting_no)
    QUALIFY sighting_no = 1 OR price IS DISTINCT FROM lag(price) OVER ad
        OR in_stock IS DISTINCT FROM lag(in_stock) OVER ad
)
SELECT link, row_number() OVER period AS version, price, in_stock, captured_at AS valid_from,
    lead(captured_at) OVER period AS valid_to,
    coalesce(lead(sighting_no) OVER period, total + 1) - sighting_no AS sightings
FROM starts WINDOW period AS (PARTITION BY link ORDER BY sighting_no)
