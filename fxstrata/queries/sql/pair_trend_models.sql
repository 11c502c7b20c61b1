-- uses: silver
WITH points AS (
    SELECT *, ln(exchange_rate) AS level, date - max(date) OVER pair AS day,
        min(exchange_rate) OVER pair < max(exchange_rate) OVER pair AS moves
    FROM silver
    WINDOW pair AS (PARTITION BY base_currency, target_currency)
)
SELECT base_currency, target_currency, count(*) AS observations,
    CASE WHEN moves THEN regr_slope(level, day) ELSE 0 END AS daily_slope,
    exp(regr_intercept(level, day)) AS trend_rate,
    CASE WHEN moves THEN corr(level, day) ** 2 END AS r_squared
FROM points
GROUP BY base_currency, target_currency, moves
HAVING count(*) >= 20
