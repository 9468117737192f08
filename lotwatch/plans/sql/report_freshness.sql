WITH sized AS (
    SELECT task_id, scrape_id, count(DISTINCT arrival_seq) AS offers
    FROM task_scrapes LEFT JOIN offers_raw USING (scrape_id) GROUP BY ALL
), measured AS (
    SELECT t.task_id, t.scrape_id, (DATE '2024-02-05' - day)::INT AS age_days, latest.offers,
        avg(earlier.offers) AS usual_offers
    FROM scheduled_tasks t
    JOIN dated_scrapes USING (scrape_id)
    JOIN sized latest USING (task_id, scrape_id)
    LEFT JOIN sized earlier ON earlier.task_id = t.task_id AND earlier.scrape_id <> t.scrape_id
    GROUP BY ALL
)
SELECT *, age_days > 7 AS is_stale, coalesce(offers < usual_offers / 2, false) AS is_short FROM measured
