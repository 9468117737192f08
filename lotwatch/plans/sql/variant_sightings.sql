-- The sightings with their day, and with a number for their variant that is null if it is incomplete.
SELECT *, make_timestamp(epoch_us(captured_at))::DATE AS day,
    CASE WHEN mark_model IS NOT NULL AND modification IS NOT NULL AND year IS NOT NULL
        THEN dense_rank() OVER (ORDER BY mark_model, complectation, modification, year) END AS variant
FROM ad_sightings
