-- uses: backfill_dates, responses, expectations_of_offers
WITH answers AS (
    SELECT DISTINCT ON (requested_base, requested_date) requested_base AS base_currency,
        requested_date AS date, arrival_seq, status AS verdict, error, fetch_date
    FROM responses
    WHERE isodow(requested_date) <= 5
    ORDER BY requested_base, requested_date, arrival_seq DESC
), outcomes AS (
    SELECT *,
        CASE WHEN isodow(date) > 5 THEN 'skipped_non_trading_day'
            WHEN verdict IS NULL OR verdict IN ('failed', 'malformed') THEN 'error'
            WHEN fetch_date IS DISTINCT FROM date THEN 'skipped_non_trading_day'
            WHEN verdict = 'bad_base' THEN 'error' ELSE 'loaded' END AS status
    FROM backfill_dates LEFT JOIN answers USING (base_currency, date)
)
SELECT outcomes.base_currency, date, status,
    CASE WHEN status = 'skipped_non_trading_day' THEN fetch_date END AS actual_date,
    CASE WHEN status = 'error' THEN coalesce(error, verdict, 'no_response') END AS error,
    len(codes) AS rows_in_silver, missing AS missing_currencies, filtered AS invalid_filtered_count
FROM outcomes
LEFT JOIN expectations_of_offers AS offer
    ON offer.arrival_seq = CASE WHEN status = 'loaded' THEN outcomes.arrival_seq END
