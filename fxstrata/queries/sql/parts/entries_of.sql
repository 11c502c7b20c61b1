-- uses: objects_of_$source
SELECT *,
    nullif(CASE WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN value::DOUBLE
        WHEN json_type(value) = 'BOOLEAN' AND value::VARCHAR = 'true' THEN 1
        WHEN json_type(value) = 'VARCHAR' THEN try_cast(regexp_extract(
            value->>'$', '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE)
        END, 'infinity') AS number
FROM (
    SELECT * EXCLUDE (rates), unnest(json_keys(rates)) AS code, unnest(rates->'$.*') AS value
    FROM objects_of_$source
)
