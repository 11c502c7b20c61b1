SELECT base_currency,
    list_sort(list_distinct(list_transform(
        string_split(coalesce(target_currencies, 'UZS,RUB,EUR,GBP'), ','),
        lambda piece: nullif(upper(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
    ))) AS expected_currencies,
    target_currencies IS NULL AS used_default
FROM load_settings
