WITH carried AS (
    SELECT scrape_id, search_url, scrape_no, day + unnest(range(7))::INT AS day FROM scrape_timeline
), standing AS (
    SELECT day, arg_max(scrape_id, scrape_no) AS scrape_id FROM carried
    WHERE day <= (SELECT max(day) FROM scrape_timeline) GROUP BY day, search_url
), listed AS (
    SELECT * FROM standing JOIN ad_sightings USING (scrape_id)
    QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY day, link)
)
SELECT day, source, dealer, count(*) AS ads, count(*) FILTER (in_stock = 'В наличии') AS stock,
    count(*) FILTER (in_stock IN ('В пути', 'На заказ')) AS for_order,
    coalesce(sum(price) FILTER (in_stock = 'В наличии'), 0)::BIGINT AS stock_value
FROM listed WHERE dealer <> '' GROUP BY ALL
