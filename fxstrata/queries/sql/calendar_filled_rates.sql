-- uses: silver
WITH lives AS (
    SELECT base_currency, target_currency, min(date) AS born, max(date) - min(date) AS age
    FROM silver
    GROUP BY base_currency, target_currency
), days AS (
    SELECT base_currency, target_currency, born + unnest(range(age + 1))::INTEGER AS date FROM lives
)
SELECT days.date, base_currency, target_currency, exchange_rate, silver.date AS rate_date,
    silver.date < days.date AS carried
FROM days ASOF JOIN silver USING (base_currency, target_currency, date)
