-- uses: silver
WITH newest AS (
    SELECT base_currency, target_currency, max(date) AS today, arg_max(exchange_rate, date) AS rate
    FROM silver
    GROUP BY base_currency, target_currency
), moves AS (
    SELECT *, (rate - exchange_rate) / exchange_rate * 100 AS change
    FROM newest JOIN silver USING (base_currency, target_currency)
)
SELECT today AS date, base_currency, target_currency, rate AS exchange_rate,
    arg_max(change, moves.date) FILTER (moves.date <= today - 7) AS week_pct,
    arg_max(change, moves.date) FILTER (moves.date <= today - 30) AS month_pct,
    arg_max(change, moves.date) FILTER (moves.date <= today - 365) AS year_pct,
    arg_max(change, moves.date) FILTER (year(moves.date) < year(today)) AS ytd_pct
FROM moves
GROUP BY today, base_currency, target_currency, rate
