-- uses: metrics_of_silver
SELECT rates.* EXCLUDE (load_timestamp), name AS target_currency_name,
    symbol AS target_currency_symbol, country AS target_currency_country,
    year, month, day, is_weekday, load_timestamp
FROM metrics_of_silver AS rates
LEFT JOIN dim_currencies ON currency_code = target_currency
LEFT JOIN dim_dates USING (date)
