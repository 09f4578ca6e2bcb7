-- Age and year standardised by their sample standard deviation.
WITH y AS (SELECT isolate_id, age, year(date) AS year FROM isolates),
s AS (SELECT avg(age) AS ma, stddev_samp(age) AS sa, avg(year) AS my, stddev_samp(year) AS sy FROM y)
SELECT isolate_id, CASE WHEN sa > 0 THEN (age - ma) / sa END AS z_age, CASE WHEN sy > 0 THEN (year - my) / sy END AS z_year
FROM y, s
