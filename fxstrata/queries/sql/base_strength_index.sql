-- uses: silver
WITH days AS (
    SELECT base_currency, date,
        lag(date) OVER (PARTITION BY base_currency ORDER BY date) AS previous_date
    FROM silver
    GROUP BY base_currency, date
), steps AS (
    SELECT days.base_currency, days.date, count(old.exchange_rate)::INTEGER AS common_targets,
        coalesce(geomean(new.exchange_rate / old.exchange_rate), 1) AS factor
    FROM days
    JOIN silver AS new USING (base_currency, date)
    LEFT JOIN silver AS old ON old.date = previous_date AND old.base_currency = new.base_currency
        AND old.target_currency = new.target_currency
    GROUP BY 1, 2
)
SELECT base_currency, date, common_targets,
    100 * product(factor) OVER (PARTITION BY base_currency ORDER BY date) AS strength_index
FROM steps
