-- uses: feed_pulls
SELECT * FROM feed_pulls
WHERE requested_date IS NULL OR (requested_date = fetch_date AND isodow(requested_date) <= 5)
