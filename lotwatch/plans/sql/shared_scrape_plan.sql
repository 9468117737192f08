SELECT job, source, region, mark, url,
    CASE WHEN source = 'a' OR contains(url, 'localPriority') THEN url
        WHEN contains(url, '?') THEN url || '&localPriority=1' ELSE url || '?localPriority=1' END AS start_url,
    count(*) AS tasks, count(DISTINCT client) AS clients, min(task_id) AS first_task_id
FROM sourced_tasks WHERE is_active AND source IS NOT NULL AND url IS NOT NULL
GROUP BY job, source, region, mark, url
