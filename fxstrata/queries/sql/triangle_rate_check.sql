-- uses: silver
WITH legs AS (SELECT * FROM silver WHERE base_currency <> target_currency), triangles AS (
    SELECT one.base_currency, two.base_currency AS via_currency, two.target_currency,
        one.exchange_rate * two.exchange_rate / direct.exchange_rate AS ratio
    FROM legs AS one
    JOIN legs AS two ON two.date = one.date AND two.base_currency = one.target_currency
    JOIN legs AS direct ON direct.date = one.date AND direct.base_currency = one.base_currency
        AND direct.target_currency = two.target_currency
)
SELECT base_currency, via_currency, target_currency, count(*) AS days_compared,
    count(*) FILTER (abs(ratio - 1) > 0.001) AS days_off,
    min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM triangles
GROUP BY base_currency, via_currency, target_currency
