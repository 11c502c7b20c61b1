-- uses: requests, silver
WITH usd AS (SELECT * FROM silver WHERE base_currency = 'USD')
SELECT request_id, asked.base_currency, asked.target_currency,
    CASE WHEN ahead.date IS NOT NULL THEN 'quoted'
        WHEN asked.base_currency = asked.target_currency THEN 'same_currency'
        WHEN back.date IS NOT NULL THEN 'inverted'
        WHEN sold.date IS NOT NULL AND bought.date IS NOT NULL THEN 'via_usd' END AS method,
    CASE method WHEN 'quoted' THEN ahead.date WHEN 'inverted' THEN back.date
        WHEN 'via_usd' THEN least(sold.date, bought.date) END AS rate_date,
    rate AS exchange_rate, amount * rate AS converted_amount
FROM requests AS asked
ASOF LEFT JOIN silver AS ahead ON ahead.base_currency = asked.base_currency
    AND ahead.target_currency = asked.target_currency AND last_date >= ahead.date
ASOF LEFT JOIN silver AS back ON back.base_currency = asked.target_currency
    AND back.target_currency = asked.base_currency AND last_date >= back.date
ASOF LEFT JOIN usd AS sold ON sold.target_currency = asked.base_currency AND last_date >= sold.date
ASOF LEFT JOIN usd AS bought
    ON bought.target_currency = asked.target_currency AND last_date >= bought.date,
LATERAL (SELECT coalesce(ahead.exchange_rate,
    CASE WHEN asked.base_currency = asked.target_currency THEN 1 END,
    1 / back.exchange_rate, bought.exchange_rate / sold.exchange_rate) AS rate)
