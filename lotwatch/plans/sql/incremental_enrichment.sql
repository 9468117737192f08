WITH known AS (
    SELECT link, arg_max(contact, seq) AS known FROM collected GROUP BY link
), fetched AS (
    SELECT link, first(contact ORDER BY fetched_at, fetch_id) AS fetched FROM usable_lookups GROUP BY link
)
SELECT scrape_id, arrival_seq, link, dealer,
    CASE WHEN known IS NOT NULL THEN 'known' WHEN contains(lower(dealer), 'меридол') THEN 'excluded'
        WHEN fetched IS NOT NULL THEN 'fetched' ELSE 'pending' END AS origin,
    CASE origin WHEN 'known' THEN known WHEN 'fetched' THEN fetched END AS contact
FROM cleaned_offers JOIN scrapes USING (scrape_id) LEFT JOIN known USING (link) LEFT JOIN fetched USING (link)
WHERE source = 'a' AND link IS NOT NULL
