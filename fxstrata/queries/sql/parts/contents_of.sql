-- uses: objects_of_$source, entries_of_$source
-- Each pull's keys, and its valid codes with their rates in order of code.
SELECT pull.* EXCLUDE (rates), pull.rates IS NOT NULL AS readable,
    coalesce(found.quoted, []) AS quoted, coalesce(found.codes, []) AS codes,
    coalesce(found.numbers, []) AS numbers
FROM objects_of_$source AS pull
LEFT JOIN (
    SELECT id, list(code) AS quoted,
        list(code ORDER BY code) FILTER (number > 0) AS codes,
        list(number ORDER BY code) FILTER (number > 0) AS numbers
    FROM entries_of_$source
    GROUP BY id
) AS found USING (id)
