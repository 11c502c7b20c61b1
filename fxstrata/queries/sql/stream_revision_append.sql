-- uses: entries_of_winners_of_corrected_pulls
SELECT fetch_date AS date, base_currency, code AS target_currency, number AS exchange_rate,
    snapshot_seq
FROM entries_of_winners_of_corrected_pulls
WHERE number > 0
