-- The comparison tasks with their source and whether they are active.
SELECT *, coalesce(lower(active) = 'да', false) AS is_active,
    CASE WHEN lower(site) IN ('кар.тест', 'картест') THEN 'a' WHEN lower(site) = 'доска' THEN 'b' END AS source
FROM compare_tasks
