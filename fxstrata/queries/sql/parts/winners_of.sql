-- uses: $source
SELECT DISTINCT ON (fetch_date, base_currency) *
FROM $source
ORDER BY fetch_date, base_currency, inserted_at DESC, id DESC
