WITH ads AS (
    SELECT *, min(scrape_no) OVER (PARTITION BY search_url, link) AS first_no
    FROM ad_sightings JOIN scrape_timeline USING (scrape_id, search_url)
)
SELECT a.scrape_id, a.search_url, a.previous_id, count(*) AS ads, count(b.link) AS kept,
    count(*) FILTER (b.link IS NULL AND a.first_no < a.scrape_no) AS returned,
    count(*) FILTER (a.first_no = a.scrape_no) AS fresh, count(*) FILTER (a.price <> b.price) AS repriced,
    (SELECT count(*) FROM ads WHERE scrape_id = a.previous_id) - count(b.link) AS gone
FROM ads a LEFT JOIN ads b ON b.scrape_id = a.previous_id AND b.link = a.link
GROUP BY a.scrape_id, a.search_url, a.previous_id
