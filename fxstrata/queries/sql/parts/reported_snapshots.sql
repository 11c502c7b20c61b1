-- uses: contents_of_winners_of_pulls
SELECT fetch_date, base_currency, coalesce(quoted, []) AS quoted, coalesce(codes, []) AS codes
FROM contents_of_winners_of_pulls
FULL JOIN (SELECT DATE '2024-01-29' AS fetch_date, base_currency FROM load_settings)
    USING (fetch_date, base_currency)
