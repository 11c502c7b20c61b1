-- uses: responses, expectations_of_offers
WITH polls AS (
    SELECT DISTINCT ON (requested_base) requested_base AS base_currency, arrival_seq,
        CASE WHEN status = 'usable' THEN fetch_date END AS api_date
    FROM responses
    WHERE requested_date IS NULL
    ORDER BY requested_base, arrival_seq DESC
), outcomes AS (
    SELECT base_currency, arrival_seq, api_date, bronze_date,
        CASE WHEN api_date IS NULL THEN 'error'
            WHEN api_date <= bronze_date THEN 'no_new_data' ELSE 'loaded' END AS status
    FROM load_settings
    LEFT JOIN polls USING (base_currency)
    LEFT JOIN (SELECT base_currency, max(fetch_date) AS bronze_date FROM raw_rates GROUP BY ALL)
        USING (base_currency)
)
SELECT outcomes.base_currency, status, api_date, bronze_date, len(codes) AS rows_in_silver,
    missing AS missing_currencies, filtered AS invalid_filtered_count
FROM outcomes
LEFT JOIN expectations_of_offers AS offer
    ON offer.arrival_seq = CASE WHEN status = 'loaded' THEN outcomes.arrival_seq END
