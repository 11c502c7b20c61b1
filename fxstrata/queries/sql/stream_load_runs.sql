-- uses: pulls
WITH pauses AS (
    SELECT *, inserted_at > lag(inserted_at) OVER (
        PARTITION BY base_currency ORDER BY inserted_at, id) + INTERVAL 30 MINUTES AS after_pause
    FROM pulls
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY base_currency ORDER BY inserted_at, id) AS run
    FROM pauses
)
SELECT base_currency, min(inserted_at) AS started_at, max(inserted_at) AS ended_at,
    count(*) AS pulls, min(fetch_date) AS first_date, max(fetch_date) AS last_date
FROM runs
GROUP BY base_currency, run
