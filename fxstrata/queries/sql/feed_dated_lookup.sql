-- uses: requests, winners_of_feed_pulls, quotes
SELECT request_id, requests.base_currency, requests.requested_date, fetch_date AS actual_date,
    id AS arrival_seq, rate
FROM requests
ASOF LEFT JOIN winners_of_feed_pulls AS published
    ON published.base_currency = requests.base_currency AND last_date >= fetch_date
LEFT JOIN quotes ON quotes.arrival_seq = id AND quote = target_currency
