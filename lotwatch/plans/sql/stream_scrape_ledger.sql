SELECT scrape_id, source, url, captured_at, count(DISTINCT arrival_seq) AS offers,
    count(arrival_seq) - offers AS resent, if(captured_at IS NULL, 0, offers) AS released,
    CASE WHEN captured_at IS NULL THEN 'no_header' WHEN offers = 0 THEN 'no_offers' ELSE 'matched' END AS status
FROM scrapes FULL JOIN offers_raw USING (scrape_id)
WHERE job = 'scheduled' OR arrival_seq IS NOT NULL
GROUP BY scrape_id, source, url, captured_at
