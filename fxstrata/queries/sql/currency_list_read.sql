WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM currency_lists
), entries AS (
    SELECT list_seq, received_at AT TIME ZONE 'UTC' AS received_at,
        unnest(json_keys(document)) AS currency_code, unnest(document->'$.*') AS value
    FROM pages
    WHERE json_type(document) = 'OBJECT'
)
SELECT currency_code, arg_max(value->>'$', list_seq) AS name, count(*) AS lists,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM entries
WHERE json_type(value) = 'VARCHAR' AND (value->>'$') <> ''
GROUP BY currency_code
