-- uses: requests
SELECT base_currency, target_currency, count(*) AS requests
FROM requests
WHERE target_currency <> ''
GROUP BY base_currency, target_currency
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
