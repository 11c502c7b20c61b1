-- uses: metrics_of_silver, metrics_of_silver_of_corrected_pulls
SELECT stage, date, base_currency, target_currency, exchange_rate, rate_change_pct, seven_day_avg,
    name AS target_currency_name, is_weekday
FROM (
    SELECT 'before' AS stage, * FROM metrics_of_silver
    UNION ALL
    SELECT 'after', * FROM metrics_of_silver_of_corrected_pulls
)
LEFT JOIN dim_currencies ON currency_code = target_currency
LEFT JOIN dim_dates USING (date)
QUALIFY date = max(date) OVER (PARTITION BY stage)
