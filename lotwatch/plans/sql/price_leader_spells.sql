WITH leaders AS (
    SELECT * FROM dealer_levels QUALIFY row_number() OVER (PARTITION BY scrape_id, variant ORDER BY price, dealer) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY search_url, variant ORDER BY captured_at, scrape_id) AS place,
        row_number() OVER (PARTITION BY search_url, variant, dealer ORDER BY captured_at, scrape_id) AS own_place
    FROM leaders
)
SELECT search_url, mark_model, complectation, modification, year,
    row_number() OVER (PARTITION BY search_url, variant ORDER BY min(place)) AS spell_no, dealer AS leader,
    min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS scrapes, min(price) AS lowest_price
FROM islands GROUP BY search_url, variant, mark_model, complectation, modification, year, dealer, place - own_place
