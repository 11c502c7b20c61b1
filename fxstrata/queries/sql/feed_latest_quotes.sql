-- uses: responses, quotes, expected_currency_lists
SELECT base_currency, quote, fetch_date AS date, rate, arrival_seq
FROM (
    SELECT DISTINCT ON (base_currency) base_currency, fetch_date, arrival_seq
    FROM responses
    WHERE status = 'usable'
    ORDER BY base_currency, fetch_date DESC, arrival_seq DESC
)
JOIN expected_currency_lists USING (base_currency)
JOIN quotes USING (arrival_seq)
WHERE len(expected_currencies) = 0 OR list_contains(expected_currencies, quote)
