-- Every active scheduled task with its latest scrape.
SELECT * FROM task_scrapes
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY captured_at DESC, scrape_id DESC) = 1
