-- Each ad as it was last seen with a price.
SELECT * FROM variant_sightings WHERE price IS NOT NULL
QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY link)
