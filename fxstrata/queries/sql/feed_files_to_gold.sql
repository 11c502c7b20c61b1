-- uses: metrics_of_silver_of_loadable_pulls, edited_currencies, wanted_calendar
SELECT rates.* EXCLUDE (load_timestamp), name AS target_currency_name,
    symbol AS target_currency_symbol, country AS target_currency_country,
    year, month, day, is_weekday, load_timestamp
FROM metrics_of_silver_of_loadable_pulls AS rates
LEFT JOIN edited_currencies ON currency_code = target_currency
LEFT JOIN wanted_calendar USING (date)
