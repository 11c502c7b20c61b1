-- uses: $source
SELECT * EXCLUDE (recent, load_timestamp),
    round((recent[-1] - recent[-2]) / recent[-2] * 100, 4) AS rate_change_pct,
    round(list_sum(recent) / len(recent), 6) AS seven_day_avg,
    load_timestamp
FROM (
    SELECT *, list(exchange_rate) OVER (pair ROWS 6 PRECEDING) AS recent
    FROM $source
    WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY date)
)
