SELECT DISTINCT request_id, upper(coalesce(nullif(base_currency, ''), 'USD')) AS base_currency,
    upper(target_currency) AS target_currency, requested_date,
    coalesce(requested_date, DATE '9999-12-31') AS last_date, amount::DOUBLE AS amount,
    requested_at AT TIME ZONE 'UTC' AS requested_at
FROM rate_requests
