-- uses: historical_backfill
SELECT base_currency, coalesce(backfill_days, 730) AS days,
    count(*) FILTER (status = 'loaded') AS loaded,
    count(*) FILTER (status = 'skipped_non_trading_day') AS skipped_non_trading_day,
    count(*) FILTER (status = 'error') AS error
FROM load_settings LEFT JOIN historical_backfill USING (base_currency)
GROUP BY base_currency, backfill_days
