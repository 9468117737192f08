SELECT task_id, position_total,
    row_number() OVER (
        PARTITION BY task_id
        ORDER BY mark_model, complectation, modification, year, price_with_discount, position_price, position_total
    ) AS sort_rank,
    row_number() OVER (
        PARTITION BY task_id, mark_model, complectation, modification, year
        ORDER BY price_with_discount, position_price, position_total
    ) = 1 AS variant_start,
    coalesce(dealer = dealer_name, false) AS is_client,
    CASE sign(price_with_discount_difference) WHEN -1 THEN 'cheaper' WHEN 1 THEN 'dearer' END AS with_discount_flag,
    CASE sign(price_no_discount_difference) WHEN -1 THEN 'cheaper' WHEN 1 THEN 'dearer' END AS no_discount_flag
FROM comparison_report JOIN compare_tasks USING (task_id)
