-- uses: backfill_dates, expected_currency_lists, contents_of_winners_of_pulls
WITH weekdays AS (
    SELECT wanted.base_currency, date, codes,
        list_filter(expected_currencies,
            lambda code: NOT list_contains(coalesce(codes, []), code)) AS missing
    FROM backfill_dates AS wanted
    JOIN expected_currency_lists USING (base_currency)
    LEFT JOIN contents_of_winners_of_pulls AS stored
        ON stored.base_currency = wanted.base_currency AND fetch_date = date
    WHERE isodow(date) <= 5
)
SELECT base_currency, date,
    CASE WHEN codes IS NULL THEN 'never_loaded' WHEN len(codes) = 0 THEN 'no_valid_rate'
        WHEN len(missing) > 0 THEN 'incomplete' END AS reason,
    coalesce(array_to_string(missing, ','), '') AS quotes
FROM weekdays
WHERE reason IS NOT NULL
