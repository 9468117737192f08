SELECT task_id, 'Сравнение' AS sheet, sort_rank, report_name, dealer, link, variant_start, is_client,
    with_discount_flag, no_discount_flag
FROM comparison_sheet_export JOIN comparison_highlights USING (task_id, sort_rank)
UNION ALL
SELECT task_id, 'Выдача', sort_rank, report_name, coalesce(dealer, ''), coalesce(r.link, ''),
    lag([mark_model, complectation, modification, year::VARCHAR]) OVER (PARTITION BY task_id ORDER BY sort_rank)
        IS DISTINCT FROM [mark_model, complectation, modification, year::VARCHAR],
    is_client, NULL, NULL
FROM listing_sheet_export JOIN scheduled_tasks USING (task_id) JOIN rank_offers r USING (scrape_id, position_total)
