-- uses: silver
SELECT 'both' AS lookup, * FROM silver WHERE date = '2024-01-26' AND target_currency = 'EUR'
UNION ALL SELECT 'date_only', * FROM silver WHERE date = '2024-01-26'
UNION ALL SELECT 'target_only', * FROM silver WHERE target_currency = 'GBP'
