-- uses: checked_snapshots, corrections
SELECT snapshot_seq, status, id, corrections.fetch_date, corrections.base_currency, inserted_at
FROM checked_snapshots LEFT JOIN corrections USING (snapshot_seq)
