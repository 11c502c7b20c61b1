SELECT base_currency, date_trunc('month', fetch_date)::DATE AS month_start, count(*) AS snapshots,
    count(*) FILTER (delay >= 172800) AS late_snapshots,
    quantile_cont(delay, 0.5) AS median_delay_seconds, max(delay)::BIGINT AS max_delay_seconds
FROM (
    SELECT fetch_date, base_currency, floor(epoch(min(inserted_at))) - epoch(fetch_date) AS delay
    FROM raw_rates
    GROUP BY fetch_date, base_currency
)
GROUP BY 1, 2
