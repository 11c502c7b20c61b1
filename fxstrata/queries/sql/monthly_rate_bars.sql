-- uses: silver
WITH bars AS (
    SELECT base_currency, target_currency, date_trunc('month', date)::DATE AS month_start,
        arg_min(exchange_rate, date) AS open_rate, max(exchange_rate) AS high_rate,
        min(exchange_rate) AS low_rate, arg_max(exchange_rate, date) AS close_rate,
        count(*) AS observations
    FROM silver
    GROUP BY 1, 2, 3
)
SELECT *,
    (close_rate - lag(close_rate) OVER pair) / lag(close_rate) OVER pair * 100 AS close_change_pct
FROM bars
WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY month_start)
