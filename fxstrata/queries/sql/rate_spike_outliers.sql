-- uses: silver
SELECT date, base_currency, target_currency, exchange_rate,
    median(exchange_rate) OVER nearby AS local_median,
    CASE WHEN exchange_rate > local_median THEN 'high' ELSE 'low' END AS direction
FROM silver
WINDOW nearby AS (PARTITION BY base_currency, target_currency ORDER BY date
    ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER nearby >= 3
    AND exchange_rate NOT BETWEEN local_median / 2 AND local_median * 2
