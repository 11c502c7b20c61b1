WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM feed_responses)
), headers AS (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY' THEN document->'$[*]' END AS elements,
        CASE WHEN regexp_full_match(document->>'$[0].date', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(document->>'$[0].date' AS DATE) END AS fetch_date,
        CASE WHEN json_type(document, '$[0].base') = 'VARCHAR'
            THEN nullif(document->>'$[0].base', '') END AS base_currency
    FROM bodies
)
SELECT arrival_seq, requested_base, requested_date, error, elements, fetch_date, base_currency,
    received_at AT TIME ZONE 'UTC' AS received_at,
    CASE WHEN error IS NOT NULL THEN 'failed'
        WHEN coalesce(len(elements), 0) = 0 OR len(elements) > len(list_filter(elements,
            lambda e: json_type(e, '$.quote') = 'VARCHAR' AND json_exists(e, '$.rate')))
            THEN 'malformed'
        WHEN fetch_date IS NULL THEN 'bad_date'
        WHEN base_currency IS NULL THEN 'bad_base'
        ELSE 'usable' END AS status
FROM headers
