-- uses: requests, convert_amounts
SELECT base_currency, target_currency, count(*) AS requests,
    count(*) - count(rate_date) AS unpriced,
    count(*) FILTER (rate_date < due - 7) AS stale,
    max(due - rate_date)::INTEGER AS max_age_days,
    min(due - CASE isodow(due) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END)
        FILTER (rate_date IS NULL OR rate_date < due - 7) AS backfill_from
FROM (SELECT *, least(last_date, DATE '2024-01-30') AS due FROM requests)
JOIN convert_amounts USING (request_id, base_currency, target_currency)
WHERE target_currency <> ''
GROUP BY base_currency, target_currency
