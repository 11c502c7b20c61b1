-- uses: responses
WITH ordered AS (
    SELECT *, first_value(CASE WHEN status = 'usable' THEN {received_at: received_at,
        arrival_seq: arrival_seq} END IGNORE NULLS) OVER (
            PARTITION BY requested_base ORDER BY received_at, arrival_seq
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery
    FROM responses
)
SELECT first(arrival_seq ORDER BY received_at, arrival_seq) AS first_arrival_seq,
    requested_base AS base_currency, min(received_at) AS started_at, count(*) AS responses,
    count(error) AS failed, min(recovery.received_at) AS recovered_at
FROM ordered
WHERE status <> 'usable'
GROUP BY requested_base, recovery
