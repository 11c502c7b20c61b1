-- uses: checked_snapshots
SELECT snapshot_seq - min(snapshot_seq) OVER () + 1
        + (SELECT coalesce(max(id), 0) FROM raw_rates) AS id,
    fetch_date, base_currency, payload AS raw_json,
    TIMESTAMP '2024-01-30 03:00:00' AS inserted_at, snapshot_seq
FROM checked_snapshots
WHERE status = 'appended'
