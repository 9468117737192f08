WITH placed AS (
    SELECT source, services, tags, row_number() OVER (model ORDER BY position_total) AS place, count(*) OVER model AS n
    FROM ad_sightings WHERE mark_model IS NOT NULL WINDOW model AS (PARTITION BY scrape_id, mark_model)
), kinds AS (
    SELECT *, unnest(['service', 'tag']) AS kind, unnest([services, tags]) AS joined FROM placed WHERE n > 1
), labelled AS (
    SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [''] END) AS label
    FROM (SELECT *, list_distinct([name FOR name IN string_split(joined, ' | ') IF name <> '']) AS names FROM kinds)
)
SELECT source, kind, label, count(*) AS sightings, avg((place - 1) / (n - 1)) AS mean_depth,
    avg((place <= 3)::INT) AS top3_share
FROM labelled GROUP BY ALL
