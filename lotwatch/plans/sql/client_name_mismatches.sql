-- The built-in distance counts bytes, so each pair is first rewritten in a one-byte alphabet of its own.
WITH sellers AS (
    SELECT DISTINCT scrape_id, dealer FROM offers_raw
), unmatched AS (
    SELECT task_id, scrape_id, dealer_name FROM scheduled_tasks JOIN sellers USING (scrape_id)
    GROUP BY ALL HAVING count(*) FILTER (dealer = dealer_name) = 0
), spelt AS (
    SELECT task_id, dealer, regexp_extract_all(lower(trim(dealer_name, ' ')), '(?s).') AS wanted,
        regexp_extract_all(lower(trim(dealer, ' ')), '(?s).') AS found
    FROM unmatched JOIN sellers USING (scrape_id) WHERE dealer <> '' AND dealer_name IS NOT NULL
), measured AS (
    SELECT task_id, dealer, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN wanted], ''), ''),
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN found], ''), '')
    )::INT AS distance
    FROM (SELECT *, list_sort(list_distinct(wanted || found)) AS alphabet FROM spelt)
)
SELECT task_id, dealer_name, dealer AS suggestion, distance
FROM unmatched LEFT JOIN (SELECT * FROM measured WHERE distance <= 2) USING (task_id)
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY distance, dealer) = 1
