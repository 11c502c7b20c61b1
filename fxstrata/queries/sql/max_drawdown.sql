-- uses: silver
WITH falls AS (
    SELECT base_currency, target_currency, date AS trough, max(exchange_rate) OVER (
            PARTITION BY base_currency, target_currency ORDER BY date) AS peak,
        (peak - exchange_rate) / peak * 100 AS fall
    FROM silver
), worst AS (
    SELECT DISTINCT ON (base_currency, target_currency) *
    FROM falls
    ORDER BY base_currency, target_currency, fall DESC, trough
)
SELECT base_currency, target_currency, fall AS max_drawdown_pct,
    min(date) FILTER (fall > 0 AND exchange_rate = peak) AS peak_date,
    min(trough) FILTER (fall > 0) AS trough_date,
    min(date) FILTER (fall > 0 AND date > trough AND exchange_rate >= peak) AS recovery_date
FROM worst JOIN silver USING (base_currency, target_currency)
GROUP BY base_currency, target_currency, fall
