SELECT task_id,
    row_number() OVER (
        PARTITION BY task_id
        ORDER BY mark_model, coalesce(complectation, 'empty'), raw_modification, raw_year, position_total
    ) AS sort_rank,
    position_total, link, coalesce(dealer = dealer_name, false) AS is_client
FROM scheduled_tasks JOIN cleaned_offers USING (scrape_id)
