-- uses: responses
SELECT requested_date AS date, count(*) AS bases_answered,
    count(*) FILTER (fetch_date < requested_date) AS bases_closed,
    bases_closed > bases_answered / 2 AS market_wide
FROM (
    SELECT DISTINCT ON (requested_base, requested_date) requested_date, fetch_date
    FROM responses
    WHERE status = 'usable' AND isodow(requested_date) <= 5
    ORDER BY requested_base, requested_date, arrival_seq DESC
)
GROUP BY requested_date
HAVING bases_closed > 0
