WITH newest AS (
    SELECT * FROM ad_sightings QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY link)
), counted AS (
    SELECT level, CASE WHEN contains(level, 'region') THEN region END AS region,
        CASE WHEN contains(level, 'mark') THEN mark END AS mark, dealer, count(*) AS n
    FROM (SELECT *, unnest(['region_mark', 'region', 'mark', 'all']) AS level FROM newest WHERE dealer <> '')
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY level, region, mark) AS share FROM counted
)
SELECT level, region, mark, sum(n)::BIGINT AS ads, count(*) AS dealers,
    first(dealer ORDER BY n DESC, dealer) AS top_dealer, max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY ALL
