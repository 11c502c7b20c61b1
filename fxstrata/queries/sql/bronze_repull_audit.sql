-- uses: contents_of_pulls
WITH compared AS (
    SELECT base_currency, fetch_date, content = lag(content) OVER in_order AS agrees,
        lead(id) OVER in_order IS NULL AND content <> first_value(content) OVER in_order AS revised
    FROM (SELECT *, {codes: codes, numbers: numbers} AS content FROM contents_of_pulls)
    WINDOW in_order AS (PARTITION BY fetch_date, base_currency ORDER BY inserted_at, id)
)
SELECT base_currency, count(*) AS pulls, count(DISTINCT fetch_date) AS dates,
    count(*) FILTER (agrees) AS repeat_pulls, count(*) FILTER (NOT agrees) AS revising_pulls,
    count(*) FILTER (revised) AS revised_dates
FROM compared
GROUP BY base_currency
