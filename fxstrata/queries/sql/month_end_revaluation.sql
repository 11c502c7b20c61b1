-- uses: requests, silver
WITH bookings AS (
    SELECT base_currency, target_currency, booked, amount, exchange_rate
    FROM (
        SELECT base_currency, target_currency, exact.amount,
            coalesce(requested_date, requested_at::DATE) AS booked, booked AS date
        FROM requests JOIN (SELECT DISTINCT request_id, amount FROM rate_requests) AS exact
            USING (request_id)
        WHERE exact.amount IS NOT NULL AND booked <= DATE '2024-01-31'
    )
    ASOF JOIN silver USING (base_currency, target_currency, date)
), balances AS (
    SELECT base_currency, target_currency, last_day(month) AS date,
        sum(amount)::DECIMAL(38, 2) AS balance, sum(amount * exchange_rate) AS booked_value
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('month', booked), DATE '2024-01-01', INTERVAL 1 MONTH)) AS month
        FROM bookings
    )
    GROUP BY ALL
)
SELECT base_currency, target_currency, balances.date AS month_end, balance, booked_value,
    exchange_rate AS closing_rate, balance * exchange_rate AS closing_value,
    closing_value - booked_value AS unrealized_gain
FROM balances ASOF JOIN silver USING (base_currency, target_currency, date)
