WITH used AS (
    SELECT source, region, mark_model, dealer, link, year, price, split_part(condition, ' ', 1)::BIGINT AS km
    FROM last_priced_sightings
    WHERE mark_model IS NOT NULL AND year IS NOT NULL AND regexp_full_match(condition, '[0-9]{1,7} км')
), nearest AS (
    SELECT a.link,
        row_number() OVER (PARTITION BY a.link ORDER BY abs(a.year - b.year), abs(a.km - b.km), b.link)::INT
            AS comparable_no,
        a.year, a.km, a.price,
        b.link AS comparable_link, b.year AS comparable_year, b.km AS comparable_km, b.price AS comparable_price
    FROM used a JOIN used b
        ON a.source = b.source AND a.region IS NOT DISTINCT FROM b.region AND a.mark_model = b.mark_model
    WHERE a.link <> b.link AND NOT coalesce(a.dealer = b.dealer AND a.dealer <> '', false)
    QUALIFY comparable_no <= 5
)
SELECT *, median(comparable_price) OVER (PARTITION BY link) AS market_price, price - market_price AS price_gap
FROM nearest
