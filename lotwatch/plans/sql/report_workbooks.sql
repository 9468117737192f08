WITH cells AS (
    SELECT 'Сравнение' AS sheet, sort_rank, c.* EXCLUDE (position_total)
    FROM comparison_report c JOIN comparison_highlights USING (task_id, position_total)
    UNION ALL BY NAME
    SELECT 'Выдача' AS sheet, sort_rank, task_id, t.region, r.* EXCLUDE (scrape_id, region)
    FROM listing_sheet_export
    JOIN scheduled_tasks t USING (task_id)
    JOIN rank_offers r USING (scrape_id, position_total)
), styles AS (
    SELECT * EXCLUDE (dealer, link), CASE WHEN is_client THEN 'DEE6EF' END AS dealer_fill,
        CASE WHEN sheet = 'Сравнение' THEN dealer_fill END AS no_gap_fill
    FROM highlighted_report_delivery
)
SELECT task_id, sheet, sort_rank, report_name || '.xlsx' AS file_name,
    nullif(COLUMNS('^(mark_model|complectation|modification)$'), '') AS "\0", year, nullif(dealer, '') AS dealer,
    price_with_discount, price_no_discount, price_with_discount_difference, price_no_discount_difference,
    position_price, position_actual, position_total, nullif(link, '') AS link, stock, for_order,
    nullif(with_nds, '') AS with_nds, nullif(condition, '') AS condition, nullif(in_stock, '') AS in_stock,
    nullif(services, '') AS services, nullif(tags, '') AS tags, photos, nullif(region, '') AS region,
    variant_start AS top_border, dealer_fill,
    CASE with_discount_flag WHEN 'cheaper' THEN 'E0C2CD' WHEN 'dearer' THEN 'DDE8CB' ELSE no_gap_fill END
        AS with_discount_fill,
    CASE no_discount_flag WHEN 'cheaper' THEN 'E0C2CD' WHEN 'dearer' THEN 'DDE8CB' ELSE no_gap_fill END
        AS no_discount_fill
FROM cells JOIN styles USING (task_id, sheet, sort_rank)
