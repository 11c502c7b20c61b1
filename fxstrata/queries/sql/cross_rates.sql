-- uses: silver
SELECT date, base_currency, sold.target_currency AS from_currency,
    bought.target_currency AS to_currency, bought.exchange_rate / sold.exchange_rate AS cross_rate
FROM silver AS sold JOIN silver AS bought USING (date, base_currency)
WHERE sold.target_currency < bought.target_currency
