-- Calendar year of each sample date.
SELECT isolate_id, date, CAST(year(date) AS INTEGER) AS year FROM isolates
