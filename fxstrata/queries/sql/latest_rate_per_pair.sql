-- uses: metrics_of_silver
SELECT * EXCLUDE (load_timestamp), (DATE '2024-01-30' - date)::INTEGER AS age_days,
    date < max(date) OVER () AS stale
FROM metrics_of_silver
QUALIFY date = max(date) OVER (PARTITION BY base_currency, target_currency)
