SELECT day AS snapshot_date, s.region, count(DISTINCT scrape_id) AS scrapes, count(*) AS offers,
    count(DISTINCT link) AS ads, min(price_with_discount) AS min_price, max(position_actual) AS max_position_actual
FROM rank_offers JOIN dated_scrapes s USING (scrape_id) GROUP BY ALL
