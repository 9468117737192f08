WITH ads AS (
    SELECT * FROM variant_sightings
    WHERE price IS NOT NULL AND variant IS NOT NULL AND dealer <> '' AND source IN ('a', 'b')
    QUALIFY count(DISTINCT source) OVER (PARTITION BY day, region, mark) = 2
), prices AS (
    SELECT day, region, mark, lower(trim(dealer, ' ')) AS dealer_key, mark_model, complectation, modification, year,
        min(price) FILTER (source = 'a') AS price_a, min(price) FILTER (source = 'b') AS price_b,
        count(DISTINCT link) FILTER (source = 'a') AS ads_a, count(DISTINCT link) FILTER (source = 'b') AS ads_b
    FROM ads GROUP BY ALL
)
SELECT *, price_b - price_a AS difference FROM prices
