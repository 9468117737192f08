SELECT task_id, position_total, mark_model, complectation, modification, year, dealer, price_with_discount,
    price_no_discount, price_with_discount_difference, price_no_discount_difference, position_price,
    position_actual, link, stock, for_order, with_nds, condition, services, tags, photos, region
FROM scrape_comparisons SEMI JOIN scheduled_tasks USING (task_id, scrape_id)
