-- uses: metrics_of_silver, metrics_of_silver_of_corrected_pulls
SELECT date, base_currency, target_currency,
    CASE WHEN old.exchange_rate IS NULL THEN 'insert'
        WHEN new.exchange_rate IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    new.exchange_rate, new.rate_change_pct, new.seven_day_avg
FROM metrics_of_silver AS old
FULL JOIN metrics_of_silver_of_corrected_pulls AS new USING (date, base_currency, target_currency)
WHERE old.exchange_rate IS DISTINCT FROM new.exchange_rate
    OR old.rate_change_pct IS DISTINCT FROM new.rate_change_pct
    OR old.seven_day_avg IS DISTINCT FROM new.seven_day_avg
