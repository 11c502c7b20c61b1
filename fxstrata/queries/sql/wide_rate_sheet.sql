-- uses: silver
SELECT date, base_currency,
    max(exchange_rate) FILTER (target_currency = 'UZS') AS uzs,
    max(exchange_rate) FILTER (target_currency = 'RUB') AS rub,
    max(exchange_rate) FILTER (target_currency = 'EUR') AS eur,
    max(exchange_rate) FILTER (target_currency = 'GBP') AS gbp
FROM silver
WHERE target_currency IN ('UZS', 'RUB', 'EUR', 'GBP')
GROUP BY date, base_currency
