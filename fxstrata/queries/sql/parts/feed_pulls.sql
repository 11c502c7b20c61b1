-- uses: responses, quotes
-- Every usable response as a pull, with its arrival_seq for an id.
SELECT arrival_seq AS id, fetch_date, base_currency, requested_date,
    json_object('amount', 1.0, 'base', base_currency, 'date', fetch_date,
        'rates', json_group_object(quote, value))::VARCHAR AS raw_json,
    TIMESTAMP '2024-01-30 03:00:00' AS inserted_at
FROM responses JOIN quotes USING (arrival_seq)
GROUP BY arrival_seq, fetch_date, base_currency, requested_date
