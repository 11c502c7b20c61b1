-- uses: rate_revision_history, silver
WITH rates AS (
    SELECT date, base_currency, target_currency,
        first(exchange_rate ORDER BY version) AS first_rate,
        epoch(greatest(max(valid_from), max(valid_to)) - min(valid_from)) AS unsettled
    FROM rate_revision_history
    GROUP BY date, base_currency, target_currency
), sizes AS (
    SELECT *, nullif(abs(exchange_rate - first_rate) / first_rate * 100, 0) AS size
    FROM rates LEFT JOIN silver USING (date, base_currency, target_currency)
)
SELECT base_currency, date_trunc('month', date)::DATE AS month_start, count(*) AS rates,
    count(size) AS revised, count(*) - count(exchange_rate) AS withdrawn,
    avg(size) AS mean_revision_pct, max(size) AS max_revision_pct,
    max(unsettled)::BIGINT AS max_seconds_to_settle
FROM sizes
GROUP BY 1, 2
