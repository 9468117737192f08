WITH counted AS (
    SELECT c.*, (mark_model, complectation, modification, year) AS variant,
        coalesce(dealer = dealer_name, false) AS is_client
    FROM comparison_report c JOIN compare_tasks USING (task_id)
    WHERE mark_model IS NOT NULL AND modification IS NOT NULL AND year IS NOT NULL
)
SELECT task_id, count(DISTINCT variant) AS variants, count(DISTINCT variant) FILTER (is_client) AS client_variants,
    count(DISTINCT variant) FILTER (is_client AND position_price = 1) AS leading_variants,
    count(DISTINCT variant) FILTER (NOT is_client AND price_with_discount_difference < 0) AS undercut_variants,
    count(DISTINCT dealer) FILTER (NOT is_client AND dealer <> '') AS rivals,
    coalesce(sum(stock) FILTER (is_client), 0)::BIGINT AS client_stock,
    coalesce(sum(stock), 0)::BIGINT AS market_stock, avg(position_price) FILTER (is_client) AS mean_position
FROM (SELECT DISTINCT task_id FROM comparison_report) LEFT JOIN counted USING (task_id) GROUP BY task_id
