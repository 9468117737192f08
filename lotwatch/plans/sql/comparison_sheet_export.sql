SELECT task_id, sort_rank, report_name, coalesce(COLUMNS(c.* EXCLUDE (task_id, position_total))::VARCHAR, '') AS "\0"
FROM comparison_report c
JOIN comparison_highlights USING (task_id, position_total)
JOIN scheduled_tasks USING (task_id)
