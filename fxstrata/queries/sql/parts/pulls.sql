SELECT id, fetch_date, base_currency, raw_json, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM raw_rates
