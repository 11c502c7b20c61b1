-- uses: responses
WITH elements AS (
    SELECT arrival_seq, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM responses
    WHERE status = 'usable'
)
SELECT arrival_seq, element->>'quote' AS quote, element->'rate' AS value,
    CASE WHEN json_type(element, '$.rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (element->'rate')::DOUBLE END AS rate
FROM elements
QUALIFY place = max(place) OVER (PARTITION BY arrival_seq, element->>'quote')
