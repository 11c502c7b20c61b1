-- uses: contents_of_winners_of_pulls
SELECT pull.base_currency, date_trunc('month', pull.fetch_date)::DATE AS month_start,
    count(*) AS bronze_rows, count(*) - count(winner.id) AS superseded_rows,
    count(*) FILTER (NOT readable) AS unreadable_snapshots,
    sum(len(quoted))::BIGINT AS entries_in,
    sum(len(quoted) - len(codes))::BIGINT AS entries_dropped,
    sum(len(codes))::BIGINT AS silver_rows
FROM raw_rates AS pull LEFT JOIN contents_of_winners_of_pulls AS winner ON winner.id = pull.id
GROUP BY 1, 2
