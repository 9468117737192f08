WITH lists AS (
    SELECT emails, count(*) AS expected FROM scheduled_tasks GROUP BY emails
), served AS (
    SELECT emails, day, task_id, min(t.received_at) AS served_at
    FROM task_scrapes t JOIN dated_scrapes USING (scrape_id) GROUP BY ALL
)
SELECT emails, day, expected, count(*) AS served, CASE WHEN count(*) = expected THEN max(served_at) END AS ready_at
FROM served JOIN lists USING (emails) GROUP BY emails, day, expected
