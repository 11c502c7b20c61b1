-- uses: $source
SELECT * EXCLUDE (raw_json, member),
    CASE WHEN json_type(member) = 'OBJECT' THEN member END AS rates
FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json->'$.rates' END AS member FROM $source)
