WITH reports AS (
    SELECT emails, task_id, CASE WHEN scrape_id IN (SELECT scrape_id FROM offers_raw) THEN report_name END AS name
    FROM scheduled_tasks WHERE emails IS NOT NULL
)
SELECT emails,
    coalesce(array_to_string([trim(e, ' ') FOR e IN string_split(emails, ',') IF trim(e, ' ') <> ''], ','), '')
        AS recipients,
    count(*) AS expected, count(name) AS produced, count(*) = count(name) AS is_complete,
    coalesce(string_agg(name || '.xlsx', ', ' ORDER BY task_id), '') AS files,
    CASE WHEN count(name) > 1 THEN 'Сравнительные таблицы 05.02.2024' ELSE min(name) END AS subject
FROM reports GROUP BY emails
