SELECT DISTINCT ON (currency_code) currency_code, name, symbol, country
FROM currency_metadata
WHERE currency_code IS NOT NULL AND name IS NOT NULL
ORDER BY currency_code, entry_seq DESC
