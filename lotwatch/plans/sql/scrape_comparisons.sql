-- The comparison of every scheduled task on each of its scrapes.
WITH listed AS (
    SELECT task_id, t.region, captured_at, b.* EXCLUDE (region), coalesce(dealer = dealer_name, false) AS is_client
    FROM task_scrapes t JOIN best_per_dealer b USING (scrape_id)
), own AS (
    SELECT * FROM listed WHERE is_client
    QUALIFY row_number() OVER (
        PARTITION BY task_id, scrape_id, mark_model, complectation, modification, year
        ORDER BY price_with_discount, position_total
    ) = 1
)
SELECT l.*, l.price_with_discount - o.price_with_discount AS price_with_discount_difference,
    l.price_no_discount - o.price_no_discount AS price_no_discount_difference
FROM listed l LEFT JOIN own o ON l.task_id = o.task_id AND l.scrape_id = o.scrape_id
    AND l.mark_model IS NOT DISTINCT FROM o.mark_model AND l.complectation = o.complectation
    AND l.modification IS NOT DISTINCT FROM o.modification AND l.year IS NOT DISTINCT FROM o.year
