-- uses: responses
WITH polls AS (
    SELECT arrival_seq, requested_base AS base_currency,
        CASE WHEN status = 'usable' THEN fetch_date END AS api_date
    FROM responses
    WHERE requested_date IS NULL
), marked AS (
    SELECT *, greatest(stored, max(api_date) OVER (PARTITION BY base_currency ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS bronze_date
    FROM polls
    LEFT JOIN (SELECT base_currency, max(fetch_date) AS stored FROM raw_rates GROUP BY ALL)
        USING (base_currency)
)
SELECT arrival_seq, base_currency,
    CASE WHEN api_date IS NULL THEN 'error'
        WHEN api_date <= bronze_date THEN 'no_new_data' ELSE 'loaded' END AS status,
    api_date, bronze_date
FROM marked
