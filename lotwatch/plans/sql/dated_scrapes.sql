-- The scrape headers with the UTC date of their capture.
SELECT *, make_timestamp(epoch_us(captured_at))::DATE AS day FROM scrapes
