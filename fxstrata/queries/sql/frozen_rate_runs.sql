-- uses: silver
WITH islands AS (
    SELECT *, max(date) OVER (PARTITION BY base_currency, target_currency) AS newest,
        row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY date)
            - row_number() OVER (
                PARTITION BY base_currency, target_currency, exchange_rate ORDER BY date) AS island
    FROM silver
)
SELECT base_currency, target_currency, min(date) AS start_date, max(date) AS end_date,
    count(*) AS observations, exchange_rate, max(date) = max(newest) AS ongoing
FROM islands
GROUP BY base_currency, target_currency, exchange_rate, island
HAVING count(*) >= 5
