WITH rivalries AS (
    SELECT task_id, r.dealer AS rival, count(*) AS meetings, count(*) FILTER (r.price < own.price) AS undercuts,
        avg(r.price - own.price) AS mean_gap
    FROM task_scrapes t
    JOIN dealer_levels own ON own.scrape_id = t.scrape_id AND own.dealer = t.dealer_name
    JOIN dealer_levels r ON r.scrape_id = own.scrape_id AND r.variant = own.variant AND r.dealer <> own.dealer
    GROUP BY ALL
)
SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY undercuts DESC, meetings DESC, rival) AS rival_rank,
    rival, meetings, undercuts, mean_gap
FROM rivalries QUALIFY rival_rank <= 5
