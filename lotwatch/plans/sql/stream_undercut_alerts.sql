WITH standings AS (
    SELECT task_id, scrape_id, mark_model, coalesce(complectation, '') AS complectation, modification, year,
        min(price) FILTER (dealer = dealer_name) AS client_price,
        first(dealer ORDER BY price, dealer) FILTER (dealer <> dealer_name) AS rival,
        min(price) FILTER (dealer <> dealer_name) AS rival_price
    FROM task_scrapes JOIN cleaned_offers USING (scrape_id)
    WHERE is_complete AND dealer <> '' AND price IS NOT NULL GROUP BY ALL
)
SELECT *, rival_price - client_price AS gap FROM standings WHERE rival_price < client_price
