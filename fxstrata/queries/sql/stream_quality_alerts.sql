-- uses: expectations_of_contents_of_feed_pulls
SELECT id AS arrival_seq, currency_code, fetch_date, base_currency,
    CASE WHEN list_contains(quoted, currency_code) THEN 'filtered_out'
        ELSE 'not_returned' END AS reason
FROM (SELECT *, unnest(missing) AS currency_code FROM expectations_of_contents_of_feed_pulls)
