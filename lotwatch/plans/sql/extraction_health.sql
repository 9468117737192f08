WITH fields AS (
    SELECT source, day,
        unnest(['mark_model', 'modification', 'year', 'dealer', 'price_with_discount', 'link']) AS field,
        unnest([mark_model, modification, year::VARCHAR, dealer, price_with_discount::VARCHAR, link]) AS cell
    FROM rank_offers JOIN dated_scrapes USING (scrape_id)
), daily AS (
    SELECT source, day, field, count(*) AS offers, count(*) - count(cell) AS missing FROM fields GROUP BY ALL
), shares AS (
    SELECT *, missing / offers AS share, sum(missing) OVER week / sum(offers) OVER week AS usual_share FROM daily
    WINDOW week AS (
        PARTITION BY source, field ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, coalesce(missing >= 10 AND share > 2 * usual_share, false) AS alarm FROM shares
