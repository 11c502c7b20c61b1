-- uses: silver
WITH RECURSIVE pegs AS (
    SELECT base_currency, target_currency
    FROM (
        SELECT base_currency, target_currency, exchange_rate, count(*) AS n FROM silver GROUP BY ALL
    )
    WHERE base_currency <> target_currency
    GROUP BY base_currency, target_currency
    HAVING sum(n) >= 20 AND max(n) * 10 >= sum(n) * 9
), ties (one, other) AS (
    SELECT base_currency, target_currency FROM pegs
    UNION SELECT target_currency, base_currency FROM pegs
), reach (code, member) AS (
    SELECT one, one FROM ties
    UNION SELECT code, other FROM reach JOIN ties ON one = member
)
SELECT code AS currency_code, min(member) AS bloc, count(DISTINCT member) AS bloc_size
FROM reach
GROUP BY code
