-- uses: silver
WITH returns AS (
    SELECT date, base_currency, target_currency, ln(exchange_rate / lag(exchange_rate) OVER (
        PARTITION BY base_currency, target_currency ORDER BY date)) AS log_return
    FROM silver
)
SELECT *, stddev_samp(log_return) OVER recent * sqrt(252) AS volatility
FROM returns
WINDOW recent AS (PARTITION BY base_currency, target_currency ORDER BY date ROWS 19 PRECEDING)
QUALIFY count(log_return) OVER recent = 20
