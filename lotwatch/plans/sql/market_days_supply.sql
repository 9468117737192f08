WITH fates AS (
    SELECT link, bool_or(gone_at IS NULL) AS is_listed FROM ad_lifetimes GROUP BY link
    HAVING is_listed OR make_timestamp(epoch_us(max(gone_at)))::DATE BETWEEN DATE '2024-01-22' AND DATE '2024-02-04'
), latest AS (
    SELECT * FROM ad_sightings QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY link)
)
SELECT source, region, mark_model, count(*) FILTER (is_listed) AS listed,
    count(*) FILTER (is_listed AND in_stock = 'В наличии') AS stock, count(*) FILTER (NOT is_listed) AS removed,
    listed * 14 / nullif(removed, 0) AS days_supply, removed / (listed + removed) AS sell_through
FROM latest JOIN fates USING (link)
WHERE mark_model IS NOT NULL
GROUP BY source, region, mark_model
