WITH ads AS (
    SELECT *, dealer <> '' AND in_stock = 'В наличии' AS is_stocked
    FROM scheduled_tasks JOIN variant_sightings USING (scrape_id) WHERE variant IS NOT NULL
)
SELECT task_id, mark_model, complectation, modification, year, count(*) FILTER (is_stocked) AS stock,
    count(DISTINCT dealer) FILTER (is_stocked) AS dealers, min(price) FILTER (is_stocked) AS min_price
FROM ads GROUP BY ALL HAVING count(*) FILTER (dealer = dealer_name) = 0 AND stock > 0
