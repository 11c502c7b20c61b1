-- uses: silver
SELECT dimension, missing_key, count(*) AS silver_rows, count(DISTINCT base_currency) AS bases,
    min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'currency' AS dimension, target_currency AS missing_key, *
    FROM silver ANTI JOIN dim_currencies ON currency_code = target_currency
    UNION ALL
    SELECT 'date', date::VARCHAR, * FROM silver ANTI JOIN dim_dates USING (date)
)
GROUP BY dimension, missing_key
