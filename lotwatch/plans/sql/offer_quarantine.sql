WITH checked AS (
    SELECT scrape_id, arrival_seq, link, CASE
        WHEN coalesce(
            mark_model, complectation, modification, raw_year, dealer, discount_digits, full_digits, with_nds, link,
            condition, in_stock, services, tags, photos::VARCHAR
        ) IS NULL THEN ['empty_record']
        ELSE [
            CASE WHEN scrape_id NOT IN (SELECT scrape_id FROM scrapes) THEN 'no_header' END,
            CASE WHEN NOT is_complete THEN 'incomplete_variant' END,
            CASE WHEN coalesce(discount_digits, '') = '' THEN 'no_price' END,
            CASE WHEN length(discount_digits) > 9 OR length(full_digits) > 9 THEN 'price_suspect' END,
            CASE WHEN coalesce(in_stock, '') NOT IN ('В наличии', 'В пути', 'На заказ') THEN 'unknown_stock' END,
            CASE WHEN count(link) OVER (PARTITION BY scrape_id, link ORDER BY arrival_seq) > 1 THEN 'repeated_link' END
        ] END AS reasons
    FROM cleaned_offers
)
SELECT scrape_id, arrival_seq, reason, link
FROM (SELECT *, unnest(reasons) AS reason FROM checked) WHERE reason IS NOT NULL
