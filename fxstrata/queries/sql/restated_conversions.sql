-- uses: requests, rate_revision_history, silver
WITH served AS (
    SELECT DISTINCT ON (request_id) request_id, amount, base_currency, target_currency, date,
        exchange_rate AS served_rate
    FROM requests JOIN rate_revision_history USING (base_currency, target_currency)
    WHERE date <= last_date AND valid_from <= requested_at
        AND (valid_to IS NULL OR valid_to > requested_at)
    ORDER BY request_id, date DESC
)
SELECT request_id, date AS rate_date, served_rate, exchange_rate AS current_rate,
    amount * served_rate AS served_amount, amount * exchange_rate AS current_amount
FROM served LEFT JOIN silver USING (date, base_currency, target_currency)
WHERE served_rate IS DISTINCT FROM exchange_rate
