WITH RECURSIVE codes AS (
    SELECT link, contact FROM collected UNION SELECT link, shown_contact FROM lookup_fetches
), marks AS (
    SELECT dealer, 'code ' || contact AS tie FROM offers_raw JOIN codes USING (link)
    WHERE dealer <> '' AND contact NOT IN ('', 'автомобиль продан', 'ошибка при получении номера')
    UNION
    SELECT dealer, 'name ' || lower(trim(dealer, ' ')) FROM offers_raw WHERE dealer <> ''
), tied AS (
    SELECT DISTINCT a.dealer, b.dealer AS other FROM marks a JOIN marks b USING (tie)
), reach AS (
    SELECT dealer, other FROM tied
    UNION
    SELECT reach.dealer, tied.other FROM reach JOIN tied ON tied.dealer = reach.other
)
SELECT dealer, min(other) AS network, count(*) AS members FROM reach GROUP BY dealer
