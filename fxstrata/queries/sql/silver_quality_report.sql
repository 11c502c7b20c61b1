-- uses: expectations_of_reported_snapshots
SELECT fetch_date, base_currency, len(codes) AS rows_in_silver, expected AS expected_currencies,
    missing AS missing_currencies, filtered AS invalid_filtered_count
FROM expectations_of_reported_snapshots
