SELECT scrape_id, captured_at, r.* EXCLUDE (scrape_id)
FROM rank_offers r JOIN dated_scrapes USING (scrape_id)
WHERE day = DATE '2024-01-23' AND r.region = 'Мирогдан' AND starts_with(mark_model || ' ', 'Velmora Taro ')
