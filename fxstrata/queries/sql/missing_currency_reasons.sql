-- uses: expectations_of_contents_of_winners_of_pulls
SELECT fetch_date, base_currency, currency_code,
    CASE WHEN list_contains(quoted, currency_code) THEN 'filtered_out'
        ELSE 'not_returned' END AS reason
FROM (SELECT *, unnest(missing) AS currency_code FROM expectations_of_contents_of_winners_of_pulls)
