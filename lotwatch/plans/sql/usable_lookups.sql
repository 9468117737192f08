-- The lookups that reached their ad, with the contact or the status that they gave.
SELECT DISTINCT link, fetched_at, fetch_id,
    coalesce(shown_contact, CASE WHEN NOT has_button THEN 'автомобиль продан' END, 'ошибка при получении номера')
        AS contact
FROM lookup_fetches WHERE NOT contains(page_title, '404')
