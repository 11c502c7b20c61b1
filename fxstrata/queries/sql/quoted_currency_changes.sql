-- uses: contents_of_winners_of_pulls
WITH steps AS (
    SELECT fetch_date AS date, base_currency, quoted, lag(quoted) OVER history AS previous_quoted,
        lag(fetch_date) OVER history AS previous_date
    FROM contents_of_winners_of_pulls
    WHERE readable
    WINDOW history AS (PARTITION BY base_currency ORDER BY fetch_date)
)
SELECT date, base_currency, code AS target_currency,
    CASE WHEN list_contains(quoted, code) THEN 'added' ELSE 'removed' END AS change_type,
    previous_date
FROM (SELECT *, unnest(quoted || previous_quoted) AS code FROM steps)
WHERE previous_date IS NOT NULL
    AND list_contains(quoted, code) <> list_contains(previous_quoted, code)
