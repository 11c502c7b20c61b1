-- uses: contents_of_pulls
SELECT DISTINCT ON (base_currency) base_currency, fetch_date, id, inserted_at, codes AS targets,
    numbers AS rates, count(*) OVER (PARTITION BY base_currency) AS pulls
FROM contents_of_pulls
ORDER BY base_currency, fetch_date DESC, inserted_at DESC, id DESC
