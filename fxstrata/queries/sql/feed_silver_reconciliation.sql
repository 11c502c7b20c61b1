-- uses: silver, feed_pulls, silver_of_feed_pulls
WITH differences AS (
    SELECT date, base_currency, target_currency,
        CASE WHEN silver.exchange_rate IS NULL THEN 'only_in_feed'
            WHEN feed.exchange_rate IS NULL THEN 'only_in_silver' ELSE 'different' END AS finding,
        silver.exchange_rate AS silver_rate, feed.exchange_rate AS feed_rate
    FROM silver FULL JOIN silver_of_feed_pulls AS feed USING (date, base_currency, target_currency)
    WHERE silver.exchange_rate IS DISTINCT FROM feed.exchange_rate
)
SELECT * FROM differences
SEMI JOIN (
    SELECT fetch_date AS date, base_currency FROM raw_rates
    INTERSECT SELECT fetch_date, base_currency FROM feed_pulls
) USING (date, base_currency)
