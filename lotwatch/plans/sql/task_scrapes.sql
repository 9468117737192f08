-- Every active scheduled task with each of its scrapes, or with null if it has none.
SELECT t.*, s.scrape_id, s.captured_at, s.received_at,
    'Сравнение ' || coalesce(client, '') || ' (' || lower(site) || ') 05.02.2024' AS report_name
FROM sourced_tasks t LEFT JOIN scrapes s USING (job, source, url)
WHERE is_active AND job = 'scheduled'
