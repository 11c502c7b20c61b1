-- uses: winners_of_pulls
SELECT fetch_date, base_currency, id, inserted_at, raw_json, superseded
FROM winners_of_pulls
JOIN (SELECT fetch_date, base_currency, count(*) - 1 AS superseded FROM raw_rates GROUP BY ALL)
    USING (fetch_date, base_currency)
