WITH known AS (
    SELECT link, arg_max(contact, seq) AS contact FROM collected GROUP BY link
), fetched AS (
    SELECT link, last(contact ORDER BY fetched_at, fetch_id) AS contact, max(fetched_at) AS updated_at
    FROM usable_lookups GROUP BY link
)
SELECT link, coalesce(f.contact, k.contact) AS contact, updated_at,
    CASE WHEN k.contact IS NULL THEN 'inserted' WHEN f.contact <> k.contact THEN 'updated' ELSE 'unchanged' END
        AS action
FROM known k FULL JOIN fetched f USING (link)
