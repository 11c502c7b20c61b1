-- uses: silver
WITH others AS (SELECT * FROM silver WHERE base_currency <> 'USD'), pivots AS (
    SELECT DISTINCT ON (date, others.base_currency) date, others.base_currency,
        target_currency AS pivot_currency, others.exchange_rate AS base_to_pivot,
        CASE WHEN target_currency = 'USD' THEN 1 ELSE usd.exchange_rate END AS usd_to_pivot
    FROM others
    LEFT JOIN (SELECT * FROM silver WHERE base_currency = 'USD') AS usd
        USING (date, target_currency)
    WHERE usd_to_pivot IS NOT NULL
    ORDER BY date, others.base_currency, target_currency <> 'USD', target_currency
)
SELECT date, base_currency, target_currency, exchange_rate, pivot_currency,
    exchange_rate / base_to_pivot * usd_to_pivot AS usd_rate
FROM others LEFT JOIN pivots USING (date, base_currency)
