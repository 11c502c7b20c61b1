-- uses: pulls, entries_of_pulls
WITH numbered AS (
    SELECT id, row_number() OVER in_order AS place, lead(inserted_at) OVER in_order AS next_at
    FROM pulls
    WINDOW in_order AS (PARTITION BY fetch_date, base_currency ORDER BY inserted_at, id)
), islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY fetch_date, base_currency, code, number ORDER BY place) AS island
    FROM entries_of_pulls JOIN numbered USING (id)
    WHERE number > 0
)
SELECT fetch_date AS date, base_currency, code AS target_currency,
    row_number() OVER (
        PARTITION BY fetch_date, base_currency, code ORDER BY min(place))::INTEGER AS version,
    number AS exchange_rate, min(inserted_at) AS valid_from,
    last(next_at ORDER BY place) AS valid_to
FROM islands
GROUP BY fetch_date, base_currency, code, number, island
