-- uses: edited_currencies
SELECT * FROM edited_currencies
UNION ALL
SELECT * FROM dim_currencies ANTI JOIN edited_currencies USING (currency_code)
