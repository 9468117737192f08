WITH gaps AS (
    SELECT *, CASE WHEN NOT is_client THEN price_with_discount_difference END AS gap FROM scrape_comparisons
), standings AS (
    SELECT task_id, scrape_id, captured_at, count(*) AS comparison_rows, count(*) FILTER (gap < 0) AS cheaper_rows,
        count(*) FILTER (gap = 0) AS equal_rows, count(*) FILTER (gap > 0) AS dearer_rows, median(gap) AS median_gap
    FROM gaps GROUP BY ALL
)
SELECT *, cheaper_rows - lag(cheaper_rows) OVER (PARTITION BY task_id ORDER BY captured_at, scrape_id) AS cheaper_change
FROM standings
