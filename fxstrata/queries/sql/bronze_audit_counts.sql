-- uses: pulls
SELECT coalesce(fetch_date::VARCHAR, 'all') AS period, count(*) AS pulls,
    count(DISTINCT (fetch_date, base_currency)) AS snapshots, max(inserted_at) AS last_inserted_at
FROM pulls
GROUP BY ROLLUP (fetch_date)
