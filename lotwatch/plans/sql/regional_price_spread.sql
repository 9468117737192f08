WITH ads AS (
    SELECT *, median(price) OVER (PARTITION BY variant) AS overall_median
    FROM last_priced_sightings WHERE variant IS NOT NULL AND region IS NOT NULL
)
SELECT mark_model, complectation, modification, year, region, count(*) AS ads, median(price) AS median_price,
    overall_median, median(price) / overall_median AS ratio,
    rank() OVER (PARTITION BY variant ORDER BY median(price)) AS region_rank
FROM ads GROUP BY variant, mark_model, complectation, modification, year, region, overall_median
QUALIFY count(*) OVER (PARTITION BY variant) >= 2
