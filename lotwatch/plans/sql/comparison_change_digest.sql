WITH recent AS (
    SELECT task_id, scrape_id, row_number() OVER (PARTITION BY task_id ORDER BY captured_at DESC, scrape_id DESC) AS age
    FROM task_scrapes WHERE scrape_id IN (SELECT scrape_id FROM offers_raw)
    QUALIFY age <= 2 AND count(*) OVER (PARTITION BY task_id) >= 2
), shown AS (
    SELECT task_id, mark_model, complectation, modification, year, dealer, age, link,
        price_with_discount AS price, price_with_discount_difference AS gap
    FROM scrape_comparisons JOIN recent USING (task_id, scrape_id)
    WHERE mark_model IS NOT NULL AND modification IS NOT NULL AND year IS NOT NULL AND dealer <> ''
    QUALIFY row_number() OVER (
        PARTITION BY task_id, age, mark_model, complectation, modification, year, dealer
        ORDER BY price_with_discount, position_total
    ) = 1
)
SELECT task_id, mark_model, complectation, modification, year, dealer,
    CASE WHEN o.age IS NULL THEN 'entered' WHEN n.age IS NULL THEN 'left'
        WHEN o.price IS DISTINCT FROM n.price THEN 'repriced' WHEN o.gap IS DISTINCT FROM n.gap THEN 'gap_moved'
    END AS change,
    o.price AS old_price, n.price AS new_price, o.gap AS old_gap, n.gap AS new_gap,
    CASE WHEN n.gap < 0 AND coalesce(o.gap, 0) >= 0 THEN 'began' WHEN o.gap < 0 AND coalesce(n.gap, 0) >= 0 THEN 'ended'
    END AS undercut,
    if(n.age IS NULL, o.link, n.link) AS link
FROM (SELECT * FROM shown WHERE age = 2) o
FULL JOIN (SELECT * FROM shown WHERE age = 1) n USING (task_id, mark_model, complectation, modification, year, dealer)
WHERE change IS NOT NULL
