-- uses: metrics_of_silver
WITH changes AS (
    SELECT date, base_currency, target_currency, rate_change_pct AS change
    FROM metrics_of_silver
    WHERE rate_change_pct IS NOT NULL
)
SELECT base_currency, a.target_currency AS target_a, b.target_currency AS target_b,
    count(*) AS observations,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN corr(a.change, b.change) END AS correlation
FROM changes AS a JOIN changes AS b USING (date, base_currency)
WHERE a.target_currency < b.target_currency
GROUP BY 1, 2, 3
HAVING count(*) >= 20
