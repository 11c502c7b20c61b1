-- uses: gold_aggregated_rates
SELECT 'closed' AS lookup, * FROM gold_aggregated_rates
WHERE target_currency = 'EUR' AND date BETWEEN '2023-12-01' AND '2024-01-15'
UNION ALL
SELECT 'since', * FROM gold_aggregated_rates WHERE date >= '2024-01-25'
UNION ALL
SELECT 'until', * FROM gold_aggregated_rates WHERE target_currency = 'UZS' AND date <= '2023-11-30'
