SELECT base_currency,
    DATE '2024-01-30' - unnest(range(coalesce(backfill_days, 730) + 1))::INTEGER AS date
FROM load_settings
