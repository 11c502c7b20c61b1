-- uses: wanted_calendar
SELECT * FROM dim_dates
UNION ALL
SELECT * FROM wanted_calendar ANTI JOIN dim_dates USING (date)
