SELECT base_currency, max(fetch_date) AS latest_date,
    (DATE '2024-01-30' - max(fetch_date))::INTEGER AS days_behind
FROM raw_rates FULL JOIN load_settings USING (base_currency)
GROUP BY 1
