-- uses: responses
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS responses,
    count(*) FILTER (status = 'usable') AS usable, count(error) AS failed,
    count(*) FILTER (error IS NULL AND status <> 'usable') AS invalid
FROM responses
GROUP BY 1
