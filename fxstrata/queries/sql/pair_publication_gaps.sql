-- uses: silver
WITH steps AS (
    SELECT *, lag(date) OVER pair AS previous_date, lag(exchange_rate) OVER pair AS previous_rate
    FROM silver
    WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY date)
)
SELECT base_currency, target_currency, previous_date, date AS next_date,
    count(*)::INTEGER AS missing_weekdays, previous_rate, exchange_rate AS next_rate
FROM (SELECT *, previous_date + unnest(range(1, date - previous_date))::INTEGER AS day FROM steps)
WHERE isodow(day) <= 5
GROUP BY ALL
