SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS day_of_week,
    (isodow(date) <= 5)::INTEGER AS is_weekday
FROM (SELECT DATE '2024-01-30' + range::INTEGER AS date FROM range(-730, 31))
