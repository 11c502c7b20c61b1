-- uses: $source, expected_currency_lists
SELECT source.*, coalesce(expected_currencies, ['EUR', 'GBP', 'RUB', 'UZS']) AS expected,
    list_filter(expected, lambda code: NOT list_contains(codes, code)) AS missing,
    len(list_filter(expected,
        lambda code: list_contains(quoted, code) AND NOT list_contains(codes, code))) AS filtered
FROM $source AS source
LEFT JOIN expected_currency_lists USING (base_currency)
