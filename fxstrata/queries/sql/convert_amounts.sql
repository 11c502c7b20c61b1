-- uses: requests, silver
SELECT request_id, requests.base_currency, requests.target_currency, date AS rate_date,
    exchange_rate, amount * exchange_rate AS converted_amount
FROM requests
ASOF LEFT JOIN silver ON silver.base_currency = requests.base_currency
    AND silver.target_currency = requests.target_currency AND last_date >= date
