-- The distinct offers, cleaned, with their raw spelling, plausible prices and list position.
WITH stripped AS (
    SELECT DISTINCT *,
        regexp_replace(price_with_discount, '[^0-9]', '', 'g') AS discount_digits,
        regexp_replace(price_no_discount, '[^0-9]', '', 'g') AS full_digits
    FROM offers_raw
), cleaned AS (
    SELECT * REPLACE (
            replace(replace(modification, chr(8201), ''), chr(160), ' ') AS modification,
            CASE WHEN regexp_full_match(year, ' *[0-9]{1,9} *') THEN TRY_CAST(year AS INT) END AS year,
            CASE WHEN length(discount_digits) <= 18 THEN TRY_CAST(discount_digits AS BIGINT) END AS price_with_discount,
            CASE WHEN length(full_digits) <= 18 THEN TRY_CAST(full_digits AS BIGINT) END AS price_no_discount
        ),
        stripped.modification AS raw_modification, stripped.year AS raw_year
    FROM stripped
)
SELECT *,
    CASE WHEN price_with_discount BETWEEN 10000 AND 999999999 THEN price_with_discount END AS price,
    CASE WHEN price_no_discount BETWEEN 10000 AND 999999999 THEN price_no_discount END AS full_price,
    mark_model IS NOT NULL AND modification IS NOT NULL AND year IS NOT NULL AS is_complete,
    row_number() OVER (PARTITION BY scrape_id ORDER BY arrival_seq) AS position_total
FROM cleaned
