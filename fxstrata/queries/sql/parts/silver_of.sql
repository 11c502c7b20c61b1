-- uses: entries_of_winners_of_$source
SELECT fetch_date AS date, base_currency, code AS target_currency, number AS exchange_rate,
    inserted_at AS load_timestamp
FROM entries_of_winners_of_$source
WHERE number > 0
