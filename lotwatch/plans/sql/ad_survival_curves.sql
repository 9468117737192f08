WITH marks AS (
    SELECT search_url, link, first(mark ORDER BY sighting_no) AS mark FROM ad_sightings GROUP BY ALL
), ends AS (
    SELECT mark, days_listed, (sum(count(*)) OVER (PARTITION BY mark ORDER BY days_listed DESC))::BIGINT AS at_risk,
        count(gone_at) AS gone, count(*) - count(gone_at) AS censored
    FROM ad_lifetimes JOIN marks USING (search_url, link) GROUP BY mark, days_listed
)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY mark ORDER BY days_listed) AS survival FROM ends
