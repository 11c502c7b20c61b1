-- uses: silver
SELECT there.date, there.base_currency AS currency_a, there.target_currency AS currency_b,
    there.exchange_rate AS rate_ab, back.exchange_rate AS rate_ba,
    rate_ab * rate_ba AS round_trip, abs(round_trip - 1) <= 0.001 AS consistent
FROM silver AS there
JOIN silver AS back ON back.date = there.date
    AND back.base_currency = there.target_currency AND back.target_currency = there.base_currency
WHERE there.base_currency < there.target_currency
