-- uses: currency_list_read
SELECT *, 'stored' AS source FROM dim_currencies
UNION ALL
SELECT currency_code, name, NULL, NULL, 'feed'
FROM currency_list_read ANTI JOIN dim_currencies USING (currency_code)
