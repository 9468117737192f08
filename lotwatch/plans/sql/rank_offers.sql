SELECT scrape_id, mark_model, complectation, modification, year, dealer, price_with_discount, price_no_discount,
    with_nds,
    CASE WHEN mark_model IS NOT NULL AND raw_modification IS NOT NULL AND raw_year IS NOT NULL THEN row_number() OVER (
        PARTITION BY scrape_id, mark_model, complectation, raw_modification, raw_year ORDER BY arrival_seq
    ) END AS position_actual,
    position_total, link, condition, in_stock, services, tags, photos, region
FROM cleaned_offers LEFT JOIN scrapes USING (scrape_id)
