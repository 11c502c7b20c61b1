-- uses: requests, convert_amounts
SELECT requested_at::DATE AS request_date, requests.base_currency, requests.target_currency,
    count(*) AS requests, count(converted_amount) AS converted,
    sum(converted_amount) AS converted_total
FROM requests JOIN convert_amounts USING (request_id)
WHERE requests.target_currency <> ''
GROUP BY 1, 2, 3
