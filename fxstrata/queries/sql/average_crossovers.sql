-- uses: metrics_of_silver
SELECT date, base_currency, target_currency, exchange_rate, seven_day_avg,
    CASE WHEN exchange_rate > seven_day_avg THEN 'up' ELSE 'down' END AS direction,
    lag(date) OVER pair AS previous_date
FROM metrics_of_silver
WHERE exchange_rate <> seven_day_avg
WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY date)
QUALIFY (exchange_rate > seven_day_avg) <> lag(exchange_rate > seven_day_avg) OVER pair
