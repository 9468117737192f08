SELECT scrape_id, arrival_seq, day AS snapshot_date, region, mark_model, complectation, modification, year, dealer,
    price_with_discount, price_no_discount, with_nds, link, condition, in_stock, services, tags, photos
FROM cleaned_offers JOIN dated_scrapes USING (scrape_id)
