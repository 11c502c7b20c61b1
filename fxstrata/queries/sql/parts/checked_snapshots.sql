WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM pending_snapshots
), headers AS (
    SELECT *,
        CASE WHEN regexp_full_match(document->>'date', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(document->>'date' AS DATE) END AS fetch_date,
        CASE WHEN json_type(document, '$.base') = 'VARCHAR'
            THEN nullif(document->>'base', '') END AS base_currency
    FROM documents
)
SELECT snapshot_seq, fetch_date, base_currency, payload,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN fetch_date IS NULL THEN 'bad_date'
        WHEN base_currency IS NULL THEN 'bad_base'
        ELSE 'appended' END AS status
FROM headers
