-- uses: metrics_of_silver
SELECT date, CASE WHEN rate_change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (PARTITION BY date, rate_change_pct > 0
        ORDER BY abs(rate_change_pct) DESC, base_currency, target_currency)::INTEGER AS mover_rank,
    base_currency, target_currency, name AS target_currency_name, exchange_rate, rate_change_pct
FROM metrics_of_silver LEFT JOIN dim_currencies ON currency_code = target_currency
WHERE rate_change_pct <> 0
QUALIFY mover_rank <= 10
