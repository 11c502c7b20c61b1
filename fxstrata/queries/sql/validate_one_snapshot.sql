-- uses: contents_of_winners_of_pulls
SELECT check_name, fetch_date, base_currency, coalesce(len(codes), 0) AS rows_in_silver,
    expected_currencies,
    list_filter(expected_currencies, lambda code: NOT list_contains(coalesce(codes, []), code))
        AS missing_currencies,
    len(list_filter(missing_currencies, lambda code: list_contains(quoted, code)))
        AS invalid_filtered_count
FROM (VALUES
    ('usual', DATE '2024-01-15', 'USD', ['EUR', 'GBP', 'RUB', 'UZS']),
    ('typed', DATE '2023-11-07', 'USD', [' EUR', 'GBP', 'UZS']),
    ('other_base', DATE '2024-01-22', 'GBP', ['EUR', 'USD']),
    ('lower_base', DATE '2024-01-26', 'usd', ['EUR']),
    ('empty', DATE '2024-01-26', 'USD', [])
) AS checks (check_name, fetch_date, base_currency, expected_currencies)
LEFT JOIN contents_of_winners_of_pulls USING (fetch_date, base_currency)
