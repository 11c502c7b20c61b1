-- uses: corrected_pulls, silver, silver_of_corrected_pulls
SELECT 'raw_rates' AS relation, 'table' AS kind, 0::BIGINT AS rows_empty,
    (SELECT count(*) FROM raw_rates) AS rows_loaded,
    (SELECT count(*) FROM corrected_pulls) AS rows_after_append
UNION ALL SELECT 'dim_currencies', 'table', 0, count(*), count(*) FROM dim_currencies
UNION ALL SELECT 'dim_dates', 'table', 0, count(*), count(*) FROM dim_dates
UNION ALL SELECT unnest(['cleaned_rates', 'aggregated_rates']), 'view', 0,
    (SELECT count(*) FROM silver), (SELECT count(*) FROM silver_of_corrected_pulls)
