-- uses: silver, silver_of_corrected_pulls
SELECT date, base_currency, target_currency,
    CASE WHEN old.exchange_rate IS NULL THEN 'insert'
        WHEN new.exchange_rate IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old.exchange_rate AS old_rate, new.exchange_rate AS new_rate
FROM silver AS old
FULL JOIN silver_of_corrected_pulls AS new USING (date, base_currency, target_currency)
WHERE old.exchange_rate IS DISTINCT FROM new.exchange_rate
