-- uses: pulls
SELECT * FROM pulls WHERE inserted_at <= TIMESTAMP '2024-01-10 00:00:00'
