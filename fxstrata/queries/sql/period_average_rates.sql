-- uses: silver
SELECT base_currency, target_currency, period_type,
    date_trunc(period_type, date)::DATE AS period_start, count(*) AS observations,
    avg(exchange_rate) AS average_rate, arg_max(exchange_rate, date) AS closing_rate
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_type FROM silver)
GROUP BY 1, 2, 3, 4
