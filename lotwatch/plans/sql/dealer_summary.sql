WITH rejected AS (
    SELECT task_id FROM dealer_ranges,
        unnest([year, min_price_with_discount, min_price_no_discount, max_price, stock, for_order]) AS cells(cell)
    WHERE NOT regexp_full_match(cell, ' *[0-9]{0,9} *')
), typed AS (
    SELECT * REPLACE (
        TRY_CAST(year AS INT) AS year,
        TRY_CAST(min_price_with_discount AS BIGINT) AS min_price_with_discount,
        TRY_CAST(min_price_no_discount AS BIGINT) AS min_price_no_discount,
        TRY_CAST(max_price AS BIGINT) AS max_price,
        TRY_CAST(stock AS BIGINT) AS stock,
        TRY_CAST(for_order AS BIGINT) AS for_order
    )
    FROM dealer_ranges ANTI JOIN rejected USING (task_id) WHERE dealer IS DISTINCT FROM 'Рынок'
), pairs AS (
    SELECT r.task_id, r.range_id, c.range_id AS client_range_id,
        row_number() OVER (
            PARTITION BY r.task_id ORDER BY r.mark_model, r.complectation, r.modification, r.year,
                r.min_price_with_discount, r.range_id, c.range_id
        ) AS sort_rank,
        r.mark_model, r.complectation, r.modification, r.year, r.dealer,
        r.min_price_with_discount, r.min_price_no_discount, r.max_price,
        r.min_price_with_discount - c.min_price_with_discount AS min_price_with_discount_difference,
        r.min_price_no_discount - c.min_price_no_discount AS min_price_no_discount_difference,
        r.max_price - c.max_price AS max_price_difference, r.stock, r.for_order, r.link
    FROM typed r
    JOIN compare_tasks t USING (task_id)
    JOIN typed c ON c.task_id = r.task_id AND c.dealer = t.dealer_name
        AND (c.mark_model, c.complectation, c.modification, c.year)
            IS NOT DISTINCT FROM (r.mark_model, r.complectation, r.modification, r.year)
    WHERE r.max_price IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY task_id, coalesce(mark_model, '') ORDER BY sort_rank) = 1 AS show_mark,
    row_number() OVER (
        PARTITION BY task_id, coalesce(complectation, ''), coalesce(modification, ''), year ORDER BY sort_rank
    ) = 1 AS show_variant
FROM pairs
