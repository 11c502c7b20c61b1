-- uses: historical_backfill, daily_incremental_load, responses, expectations_of_offers
WITH answers AS (
    SELECT DISTINCT ON (requested_base, requested_date) requested_base AS base_currency,
        requested_date, arrival_seq, responses.base_currency AS stored_base
    FROM responses
    ORDER BY requested_base, requested_date, arrival_seq DESC
), backfill AS (
    SELECT 'backfill' AS job, outcome.base_currency, date, status, arrival_seq, stored_base
    FROM historical_backfill AS outcome
    LEFT JOIN answers ON answers.base_currency = outcome.base_currency AND requested_date = date
), marks AS (
    SELECT base_currency, max(fetch_date) AS mark
    FROM (
        SELECT base_currency, fetch_date FROM raw_rates
        UNION ALL
        SELECT stored_base, date FROM backfill WHERE status = 'loaded'
    )
    GROUP BY ALL
), daily AS (
    SELECT 'daily' AS job, base_currency, api_date AS date, arrival_seq, mark AS bronze_date,
        CASE WHEN api_date IS NULL THEN 'error'
            WHEN api_date <= mark THEN 'no_new_data' ELSE 'loaded' END AS status
    FROM daily_incremental_load
    LEFT JOIN (FROM answers WHERE requested_date IS NULL) USING (base_currency)
    LEFT JOIN marks USING (base_currency)
)
SELECT job, runs.base_currency, date, status, bronze_date, len(codes) AS rows_in_silver,
    list_filter(missing, lambda code: list_contains(quoted, code)) AS filtered_out,
    list_filter(missing, lambda code: NOT list_contains(quoted, code)) AS not_returned
FROM (FROM backfill UNION ALL BY NAME FROM daily) AS runs
LEFT JOIN expectations_of_offers AS offer
    ON offer.arrival_seq = CASE WHEN status = 'loaded' THEN runs.arrival_seq END
